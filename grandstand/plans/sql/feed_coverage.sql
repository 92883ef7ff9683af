WITH feeds AS (
    SELECT 'json' AS feed, fan_id, race_id, device_type FROM json_rows
    UNION ALL
    SELECT 'csv', nullif(fan_id, ''), nullif(race_id, ''), device_type FROM csv_rows
    UNION ALL
    SELECT 'typed', fan_id, race_id, device_type FROM fan_events
),
cleaned AS (
    SELECT feed, fan_id, {standard:race_id} AS race,
           count(DISTINCT feed) OVER (PARTITION BY race, fan_id) AS feeds_of_fan
    FROM feeds WHERE {trimmed:device_type} IS DISTINCT FROM 'Other'
)
SELECT race, count(*) FILTER (feed = 'json') AS json_events,
       count(*) FILTER (feed = 'csv') AS csv_events,
       count(*) FILTER (feed = 'typed') AS typed_events, count(DISTINCT fan_id) AS fans,
       count(DISTINCT fan_id) FILTER (feeds_of_fan > 1) AS shared_fans,
       concat_ws(',', if(json_events = 0, 'json', NULL), if(csv_events = 0, 'csv', NULL),
                 if(typed_events = 0, 'typed', NULL)) AS missing_feeds
FROM cleaned
GROUP BY race
