SELECT fan_id, event_time, viewer_country, country_key FROM typed_events
