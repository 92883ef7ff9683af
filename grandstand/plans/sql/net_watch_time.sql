WITH views AS (
    SELECT fan_id, race, seconds_watched, epoch(event_at)::BIGINT AS opens,
           opens + seconds_watched AS closes
    FROM (SELECT * FROM kept WHERE seconds_watched BETWEEN 1 AND 86400)
    WHERE fan_id IS NOT NULL AND race IS NOT NULL AND event_at IS NOT NULL
),
marked AS (
    SELECT *, opens > max(closes) OVER (
        PARTITION BY fan_id, race ORDER BY opens RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM views
),
stretches AS (
    SELECT fan_id, race, count(*) AS n, sum(seconds_watched) AS gross,
           max(closes) - min(opens) AS net
    FROM (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY fan_id, race ORDER BY opens) AS no
        FROM marked
    )
    GROUP BY fan_id, race, no
)
SELECT fan_id, race, sum(n)::BIGINT AS view_count, sum(gross)::BIGINT AS gross_seconds,
       sum(net)::BIGINT AS net_seconds, count(*) AS spells
FROM stretches
GROUP BY fan_id, race
