SELECT fan_id, race_id, event_time, viewer_country, distance,
       country, capital, continent, main_language, currency
FROM kept
JOIN nearest_keys USING (country_key)
JOIN lookup ON lookup.country_key = nearest_key
WHERE 4 * distance <= length(kept.country_key)
