SELECT race, count(*) FILTER (excluded) AS excluded, count(*) FILTER (NOT excluded) AS events,
       count(DISTINCT fan_id) FILTER (NOT excluded) AS fans,
       coalesce(sum(seconds_watched) FILTER (NOT excluded), 0)::BIGINT AS seconds,
       count(*) FILTER (NOT excluded AND prediction_clicked) AS predictions,
       count(*) FILTER (NOT excluded AND merchandising_clicked) AS merch_clicks,
       predictions / nullif(events, 0) AS prediction_rate,
       merch_clicks / nullif(events, 0) AS merch_rate
FROM typed_events
GROUP BY race
