SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * back) AS window_start, count(*) AS n_calls,
       count(*) FILTER (status NOT IN ('ok', 'empty')) AS n_failed,
       count(*) FILTER (http_status = 429) AS n_throttled, n_failed / n_calls AS failure_rate
FROM (SELECT *, unnest(range(4)) AS back FROM answers)
GROUP BY 1
