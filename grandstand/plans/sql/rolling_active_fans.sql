WITH activity AS (
    SELECT DISTINCT fan_id, event_at::DATE AS active_on,
           min(event_at::DATE) OVER (PARTITION BY fan_id) AS first_on
    FROM kept WHERE fan_id IS NOT NULL AND event_at IS NOT NULL
)
SELECT event_date, count(DISTINCT fan_id) FILTER (first_on = event_date) AS new_fans,
       count(DISTINCT fan_id) FILTER (active_on = event_date) AS fans_1d,
       count(DISTINCT fan_id) FILTER (active_on > event_date - 7) AS fans_7d,
       count(DISTINCT fan_id) AS fans_28d
FROM (SELECT DISTINCT active_on AS event_date FROM activity)
JOIN activity ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
