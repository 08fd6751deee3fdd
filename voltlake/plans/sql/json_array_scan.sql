SELECT file_name, page_no, pos, canonical(element) AS doc FROM file_elements
