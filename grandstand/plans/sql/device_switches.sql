WITH views AS (
    SELECT DISTINCT fan_id, race, event_at, device FROM kept
    WHERE fan_id IS NOT NULL AND race IS NOT NULL AND event_at IS NOT NULL AND device <> ''
),
steps AS (
    SELECT fan_id, device AS to_device,
           lag(device) OVER (PARTITION BY fan_id, race ORDER BY event_at, device) AS from_device
    FROM views
)
SELECT from_device, to_device, count(*) AS moves, count(DISTINCT fan_id) AS fans,
       count(*) / sum(count(*)) OVER (PARTITION BY from_device) AS share
FROM steps WHERE from_device IS NOT NULL
GROUP BY from_device, to_device
