SELECT race, time_bucket(INTERVAL 5 MINUTES, event_at) - to_minutes(back) AS window_start,
       count(*) AS events, coalesce(sum(seconds_watched), 0)::BIGINT AS seconds,
       count(*) FILTER (prediction_clicked) AS predictions,
       count(*) FILTER (merchandising_clicked) AS merch_clicks
FROM kept, range(0, 15, 5) AS offsets(back)
WHERE event_at IS NOT NULL
GROUP BY ALL
