WITH main_devices AS (
    SELECT fan_id, device AS main_device FROM kept WHERE device <> ''
    GROUP BY fan_id, device
    QUALIFY row_number() OVER (PARTITION BY fan_id ORDER BY count(*) DESC, device) = 1
)
SELECT fan_id, count(*) AS events, count(DISTINCT race) AS races,
       coalesce(sum(seconds_watched), 0)::BIGINT AS seconds,
       count(*) FILTER (prediction_clicked) AS predictions,
       count(*) FILTER (merchandising_clicked) AS merch_clicks,
       min(event_at) AS first_seen, max(event_at) AS last_seen, main_device
FROM kept LEFT JOIN main_devices USING (fan_id)
WHERE fan_id IS NOT NULL
GROUP BY fan_id, main_device
