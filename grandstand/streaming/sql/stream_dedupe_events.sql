SELECT DISTINCT fan_id, race, event_time, viewer_country, device_type, seconds_watched,
       prediction_clicked, merchandising_clicked
FROM kept
