WITH feeds AS (
    SELECT 'json' AS feed, * FROM json_rows
    UNION ALL BY NAME
    SELECT 'typed' AS feed, * FROM fan_events
    UNION ALL BY NAME
    SELECT 'csv' AS feed, nullif(fan_id, '') AS fan_id, nullif(race_id, '') AS race_id, event_time,
           viewer_country, nullif(device_type, '') AS device_type,
           try_cast(regexp_extract({trimmed:seconds_watched}, '^-?[0-9]+$') AS BIGINT)
               AS seconds_watched,
           CASE {key:prediction_clicked} WHEN 'true' THEN true WHEN 'false' THEN false END
               AS prediction_clicked,
           CASE {key:merchandising_clicked} WHEN 'true' THEN true WHEN 'false' THEN false END
               AS merchandising_clicked
    FROM csv_rows
)
SELECT feed, fan_id, {standard:race_id} AS race, {time:event_time} AS event_at, device_type,
       seconds_watched, prediction_clicked, merchandising_clicked, country, continent
FROM feeds LEFT JOIN lookup ON country_key = {key:viewer_country}
WHERE {trimmed:device_type} IS DISTINCT FROM 'Other'
