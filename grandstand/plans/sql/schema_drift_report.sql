WITH declared_keys AS (
    SELECT unnest([
        'FanID', 'RaceID', 'Timestamp', 'ViewerLocationCountry', 'DeviceType',
        'EngagementMetric_secondswatched', 'PredictionClicked', 'MerchandisingClicked'
    ]) AS key
),
sightings AS (
    SELECT file_name, delivered_at, key,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type
    FROM json_members JOIN fan_lines USING (file_name, line_no)
    UNION ALL
    SELECT file_name, delivered_at, key, 'absent'
    FROM json_rows, declared_keys WHERE NOT list_contains(keys, key)
)
SELECT key AS key_name, json_type, key IN (SELECT key FROM declared_keys) AS declared,
       count(*) AS records, count(DISTINCT file_name) AS files,
       min(delivered_at) AS first_delivered_at
FROM sightings
GROUP BY key, json_type
