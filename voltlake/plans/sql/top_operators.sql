SELECT country_code, row_number() OVER (PARTITION BY country_code ORDER BY n_sites DESC, operator)::INT AS place,
       operator, n_sites, n_sites / n_all AS share
FROM (
    SELECT country_code, j ->> '$.OperatorInfo.Title' AS operator, count(*) AS n_sites,
           sum(count(*)) OVER (PARTITION BY country_code) AS n_all
    FROM newest_sites
    WHERE country_code IS NOT NULL
    GROUP BY 1, 2)
WHERE operator IS NOT NULL
QUALIFY place <= 5
