SELECT * EXCLUDE (race, country_key, event_at, device, excluded),
       concat_ws(',',
           if(coalesce({trimmed:fan_id}, '') = '', 'missing_fan', NULL),
           if(coalesce({trimmed:race_id}, '') = '', 'missing_race', NULL),
           if(event_at IS NULL, 'bad_time', NULL),
           if(event_at > delivered_at, 'future_time', NULL),
           if(coalesce(seconds_watched, -1) < 0, 'bad_seconds', NULL),
           if(prediction_clicked IS NULL OR merchandising_clicked IS NULL, 'missing_flag', NULL)
       ) AS violations
FROM typed_events
WHERE violations <> ''
