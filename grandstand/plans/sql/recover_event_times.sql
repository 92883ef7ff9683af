WITH odd AS MATERIALIZED (
    SELECT *, {trimmed:event_time} AS text, row_number() OVER () AS event_no
    FROM typed_events WHERE event_time IS NOT NULL AND event_at IS NULL
),
guesses AS (
    SELECT event_no, delivered_at, text, unnest([
        try_cast(text AS TIMESTAMP),
        try_strptime(text, '%d/%m/%Y %H:%M'),
        try_strptime(text, '%m/%d/%Y %H:%M')
    ]) AS reading
    FROM odd
),
readings AS (
    SELECT event_no, delivered_at,
           CASE text WHEN strftime(reading, '%Y-%m-%d %H:%M:%S') THEN 'padded'
                     WHEN strftime(reading, '%Y-%m-%dT%H:%M:%S') THEN 'iso'
                     WHEN strftime(reading, '%Y-%m-%dT%H:%M:%SZ') THEN 'iso'
                     WHEN strftime(reading, '%d/%m/%Y %H:%M') THEN 'day_first'
                     WHEN strftime(reading, '%m/%d/%Y %H:%M') THEN 'month_first' END AS layout,
           reading
    FROM guesses WHERE layout IS NOT NULL AND year(reading) > 0
    UNION ALL
    SELECT event_no, delivered_at, 'epoch', make_timestamp(try_cast(text AS BIGINT) * 1000000)
    FROM odd WHERE regexp_full_match(text, '[0-9]{10}')
),
best AS (
    SELECT event_no, layout, reading FROM readings WHERE reading <= delivered_at
    QUALIFY row_number() OVER (PARTITION BY event_no ORDER BY reading DESC, layout) = 1
)
SELECT fan_id, race_id, event_time, delivered_at, layout, reading AS event_at
FROM odd LEFT JOIN best USING (event_no)
