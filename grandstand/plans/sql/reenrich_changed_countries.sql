SELECT fan_id, race_id, event_time, viewer_country, matched AS was_matched,
       merged_lookup.* EXCLUDE (country_key, outcome)
FROM located JOIN merged_lookup USING (country_key)
WHERE outcome IN ('inserted', 'updated')
