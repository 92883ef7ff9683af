WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS event_no FROM kept),
statements AS (
    SELECT 'revision' AS origin, * FROM keyed_revisions WHERE valid_from IS NOT NULL
    UNION ALL BY NAME
    SELECT 'base' AS origin, * FROM lookup
),
chosen AS (
    SELECT event_no, statements.* FROM numbered JOIN statements USING (country_key)
    WHERE origin = 'base' OR valid_from <= event_at
    QUALIFY row_number() OVER (
        PARTITION BY event_no ORDER BY valid_from DESC NULLS LAST, revision_id DESC
    ) = 1
)
SELECT fan_id, race_id, event_time, viewer_country, coalesce(origin, 'none') AS origin, revision_id,
       country, capital, continent, main_language, currency
FROM numbered LEFT JOIN chosen USING (event_no)
