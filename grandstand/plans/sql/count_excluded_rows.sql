SELECT 'filter' AS namespace, 'device_other' AS name, count(*) AS value
FROM typed_events WHERE excluded
