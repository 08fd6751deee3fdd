SELECT DISTINCT visit_id, locale, nullif(string_split(locale, '_')[-1], '') AS country_code FROM page_visits
