SELECT fan_id, race, event_time, viewer_country, device_type, seconds_watched, prediction_clicked,
       merchandising_clicked, min(delivered_at) AS first_delivered_at, count(*) AS copies
FROM kept
GROUP BY ALL
