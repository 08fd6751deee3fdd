WITH additions AS (
    SELECT * FROM (
        SELECT country_code, date_trunc('month', created_at)::DATE AS month, true AS is_site FROM stored_pois
        UNION ALL
        SELECT country_code, date_trunc('month', c.created_at)::DATE, false
        FROM stored_connections c JOIN stored_pois USING (poi_uuid))
    WHERE month IS NOT NULL
), calendar AS (
    SELECT country_code, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM additions
    GROUP BY country_code
), monthly AS (
    SELECT c.country_code, c.month, count(*) FILTER (is_site) AS new_sites,
           count(*) FILTER (NOT is_site) AS new_connections
    FROM calendar c LEFT JOIN additions a ON a.country_code IS NOT DISTINCT FROM c.country_code AND a.month = c.month
    GROUP BY c.country_code, c.month
)
SELECT *, (sum(new_sites) OVER so_far)::BIGINT AS total_sites,
       (sum(new_connections) OVER so_far)::BIGINT AS total_connections
FROM monthly
WINDOW so_far AS (PARTITION BY country_code ORDER BY month)
