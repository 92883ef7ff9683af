SELECT json_events.file_name, json_events.line_no, fan_id, race AS race_id, event_time,
       viewer_country, device_type, seconds_watched, prediction_clicked, merchandising_clicked,
       edition.line_no IS NOT NULL AS matched, country, capital, continent, main_language, currency
FROM json_events LEFT JOIN edition USING (country_key)
WHERE NOT excluded
