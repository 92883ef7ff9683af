WITH latest AS (
    SELECT fan_id, event_at AS located_at, country_key, currency
    FROM located WHERE matched AND event_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fan_id ORDER BY event_at DESC, country_key) = 1
)
SELECT *
FROM (
    SELECT fan_id, count(*) AS events, coalesce(sum(seconds_watched), 0)::BIGINT AS seconds
    FROM kept WHERE fan_id IS NOT NULL
    GROUP BY fan_id
)
LEFT JOIN latest USING (fan_id)
