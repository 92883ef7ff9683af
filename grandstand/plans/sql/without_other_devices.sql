SELECT * EXCLUDE (race, country_key, event_at, device, excluded) FROM kept
