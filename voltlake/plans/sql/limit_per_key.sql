SELECT run_no, source_key,
       row_number() OVER (PARTITION BY run_no, source_key ORDER BY source_file, pos)::INT AS place,
       source_file, pos, doc
FROM (SELECT DISTINCT * FROM site_docs)
QUALIFY place <= 20
