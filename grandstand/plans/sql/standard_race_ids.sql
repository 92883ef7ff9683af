SELECT fan_id, event_time, race_id, race FROM typed_events
