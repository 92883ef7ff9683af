WITH marked AS (
    SELECT *, event_at > lag(event_at) OVER (PARTITION BY fan_id ORDER BY event_at)
                         + INTERVAL 3600 SECONDS AS after_gap
    FROM kept WHERE fan_id IS NOT NULL AND event_at IS NOT NULL
)
SELECT fan_id, min(event_at) AS session_start, max(event_at) AS last_event_at, count(*) AS events,
       count(*) FILTER (merchandising_clicked) AS merch_clicks
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY fan_id ORDER BY event_at) AS session_no
    FROM marked
)
GROUP BY fan_id, session_no
