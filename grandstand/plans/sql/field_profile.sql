WITH counted AS (
    SELECT field_name, value, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE delivered_at)::VARCHAR FROM fan_events)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (*))
    GROUP BY ALL
)
SELECT field_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER ({trimmed:value} = ''), 0)::BIGINT AS blank_rows,
       count(value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_rows
FROM (SELECT column_name AS field_name FROM (DESCRIBE fan_events))
LEFT JOIN counted USING (field_name)
WHERE field_name <> 'delivered_at'
GROUP BY field_name
