SELECT fan_id, race_id, event_time, viewer_country, device_type, seconds_watched,
       prediction_clicked, merchandising_clicked, row_no IS NOT NULL AS matched,
       country, capital, continent, main_language, currency
FROM typed_events LEFT JOIN lookup USING (country_key)
