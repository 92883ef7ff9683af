SELECT fan_id, race, shop.event_at AS merch_at, max(prediction.event_at) AS prediction_at,
       date_diff('second', prediction_at, merch_at) AS lag_seconds
FROM (SELECT DISTINCT fan_id, race, event_at FROM kept WHERE merchandising_clicked) AS shop
JOIN (SELECT DISTINCT fan_id, race, event_at FROM kept WHERE prediction_clicked) AS prediction
    USING (fan_id, race)
WHERE date_diff('second', prediction.event_at, shop.event_at) BETWEEN 0 AND 3600
GROUP BY fan_id, race, merch_at
