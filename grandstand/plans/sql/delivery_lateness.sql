SELECT delivered_at::DATE AS delivery_date, count(*) AS events,
       count(*) FILTER (delay IS NULL) AS untimed,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 7200) AS within_2h,
       count(*) FILTER (delay BETWEEN 7201 AND 86400) AS within_24h,
       count(*) FILTER (delay > 86400) AS over_24h,
       max(delay) AS max_delay_seconds
FROM (
    SELECT delivered_at, date_diff('second', event_at, date_trunc('second', delivered_at)) AS delay
    FROM typed_events
)
GROUP BY ALL
