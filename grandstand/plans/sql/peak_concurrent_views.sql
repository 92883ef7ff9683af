WITH views AS (
    SELECT race, event_at, event_at + to_seconds(seconds_watched) AS end_at
    FROM kept
    WHERE race IS NOT NULL AND event_at IS NOT NULL AND seconds_watched BETWEEN 1 AND 86400
),
levels AS (
    SELECT race, instant, change, sum(change) OVER (PARTITION BY race ORDER BY instant) AS playing
    FROM (
        SELECT race, event_at AS instant, 1 AS change FROM views
        UNION ALL
        SELECT race, end_at, -1 FROM views
    )
)
SELECT race, count(*) FILTER (change = 1) AS view_count, max(playing)::BIGINT AS peak_views,
       first(instant ORDER BY playing DESC, instant) AS peak_at
FROM levels
GROUP BY race
