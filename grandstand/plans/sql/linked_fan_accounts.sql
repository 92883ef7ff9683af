WITH RECURSIVE reports AS (
    SELECT DISTINCT fan_id, race, event_at, viewer_country, device_type, seconds_watched
    FROM typed_events
),
links AS MATERIALIZED (
    SELECT this.fan_id, other.fan_id AS partner
    FROM reports AS this
    JOIN reports AS other USING (race, event_at, viewer_country, device_type, seconds_watched)
    WHERE this.fan_id <> other.fan_id
    GROUP BY ALL
    HAVING count(DISTINCT race) > 1
),
reachable(origin, reached) AS (
    SELECT fan_id, fan_id FROM links
    UNION
    SELECT origin, partner FROM reachable JOIN links ON fan_id = reached
)
SELECT origin AS fan_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY origin
