WITH daily AS (
    SELECT user_id, ts::DATE AS day, event_type
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts::DATE ORDER BY ts, event_id, event_type NULLS FIRST) = 1
), compared AS (
    SELECT *, lag(day) OVER days IS NULL OR lag(event_type) OVER days IS DISTINCT FROM event_type AS affected
    FROM daily
    WINDOW days AS (PARTITION BY user_id ORDER BY day)
)
SELECT user_id, last(event_type ORDER BY day) AS event_type, count(*) AS n_attempted,
       count(*) FILTER (affected) AS n_affected, max(day) FILTER (affected) AS last_affected
FROM compared
GROUP BY user_id
