SELECT fan_id, race_id, event_time,
       to_json(struct_pack(seconds_watched, prediction_clicked, merchandising_clicked))::VARCHAR
           AS engagement
FROM fan_events
