-- Views that the SQL twins share, in DuckDB's dialect. They favour plainness over speed.
WITH RECURSIVE
json_lines AS (
    SELECT *,
           {trimmed:line_text} AS trimmed,
           -- DuckDB lets trailing commas, NaN and Infinity pass; standard JSON does not.
           json_valid(trimmed) AND NOT regexp_matches(
               regexp_replace(trimmed, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) AS is_json,
           CASE WHEN trimmed = '' THEN 'blank'
                WHEN is_json AND trimmed LIKE '{%' THEN 'valid'
                ELSE 'invalid' END AS verdict
    FROM fan_lines
),
json_members AS (
    SELECT file_name, line_no, key, type, value ->> '$' AS text
    FROM (SELECT * FROM json_lines WHERE verdict = 'valid'), json_each(trimmed)
    QUALIFY id = max(id) OVER (PARTITION BY file_name, line_no, key)
),
json_rows AS (
    SELECT file_name, line_no, delivered_at,
           max(text) FILTER (key = 'FanID') AS fan_id,
           max(text) FILTER (key = 'RaceID') AS race_id,
           max(text) FILTER (key = 'Timestamp') AS event_time,
           max(text) FILTER (key = 'ViewerLocationCountry') AS viewer_country,
           max(text) FILTER (key = 'DeviceType') AS device_type,
           max(try_cast(text AS BIGINT))
               FILTER (key = 'EngagementMetric_secondswatched' AND type IN ('BIGINT', 'UBIGINT'))
               AS seconds_watched,
           max(text = 'true') FILTER (key = 'PredictionClicked' AND type = 'BOOLEAN')
               AS prediction_clicked,
           max(text = 'true') FILTER (key = 'MerchandisingClicked' AND type = 'BOOLEAN')
               AS merchandising_clicked,
           coalesce(list(key) FILTER (key IS NOT NULL), []) AS keys,
           count(*) FILTER (key = 'LocationData' AND type = 'OBJECT') > 0 AS came_located
    FROM json_lines LEFT JOIN json_members USING (file_name, line_no)
    WHERE verdict = 'valid'
    GROUP BY file_name, line_no, delivered_at
),

csv_lines AS (
    SELECT *, [
        CASE WHEN field LIKE '"%'
             THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_replace(field, '^"([^"]|"")*"?', '')
             ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS fields
    FROM (
        SELECT 'fan_csv_lines' AS source_table, 8 AS width, file_name, line_no, line_text
        FROM fan_csv_lines
        UNION ALL
        SELECT 'country_lines', 11, file_name, line_no, line_text FROM country_lines
    )
    WHERE line_no > 1
),
csv_rows AS (
    SELECT file_name, line_no, fields[1] AS fan_id, fields[2] AS race_id, fields[3] AS event_time,
           fields[4] AS viewer_country, fields[5] AS device_type, fields[6] AS seconds_watched,
           fields[7] AS prediction_clicked, fields[8] AS merchandising_clicked
    FROM csv_lines WHERE source_table = 'fan_csv_lines' AND len(fields) = width
),
edition_rows AS (
    SELECT file_name, line_no, fields[1] AS country, fields[2] AS capital, fields[3] AS gdp,
           fields[4] AS population, fields[5] AS growth_rate, fields[6] AS life_expectancy,
           fields[7] AS median_age, fields[8] AS urban_share, fields[9] AS continent,
           fields[10] AS main_language, fields[11] AS currency
    FROM csv_lines WHERE source_table = 'country_lines' AND len(fields) = width
),

keyed_countries AS (SELECT *, {key:country} AS country_key FROM countries),
keyed_revisions AS (SELECT DISTINCT *, {key:country} AS country_key FROM country_revisions),
lookup AS (
    SELECT * FROM keyed_countries QUALIFY row_no = max(row_no) OVER (PARTITION BY country_key)
),
edition AS (
    SELECT *, {key:country} AS country_key FROM edition_rows
    QUALIFY row_number() OVER (PARTITION BY country_key ORDER BY file_name DESC, line_no DESC) = 1
),
merged_lookup AS (
    SELECT country_key,
           CASE WHEN old.row_no IS NULL THEN 'inserted'
                WHEN (new.country, new.capital, new.continent, new.main_language, new.currency)
                     IS DISTINCT FROM
                     (old.country, old.capital, old.continent, old.main_language, old.currency)
                THEN 'updated' ELSE 'unchanged' END AS outcome,
           new.country, new.capital, new.continent, new.main_language, new.currency
    FROM edition AS new LEFT JOIN lookup AS old USING (country_key)
    UNION ALL
    SELECT country_key, 'retained', country, capital, continent, main_language, currency
    FROM lookup ANTI JOIN edition USING (country_key)
),

json_events AS (
    SELECT *, {standard:race_id} AS race, {key:viewer_country} AS country_key,
           {trimmed:device_type} IS NOT DISTINCT FROM 'Other' AS excluded
    FROM json_rows
),
typed_events AS (
    SELECT *, {standard:race_id} AS race, {key:viewer_country} AS country_key,
           {time:event_time} AS event_at, {trimmed:device_type} AS device,
           device IS NOT DISTINCT FROM 'Other' AS excluded
    FROM fan_events
),
kept AS (SELECT * FROM typed_events WHERE NOT excluded),
located AS (
    SELECT *, row_no IS NOT NULL AS matched FROM kept LEFT JOIN lookup USING (country_key)
),

missed AS (
    SELECT country_key, count(*) AS events, count(DISTINCT fan_id) AS fans
    FROM located WHERE NOT matched
    GROUP BY ALL
),
-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per code point.
distances AS (
    SELECT missed.country_key, lookup.country_key AS nearest_key,
           array_to_string(list_distinct(split(missed.country_key || nearest_key, '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(
               translate(missed.country_key, used, bytes), translate(nearest_key, used, bytes)
           )::INTEGER AS distance
    FROM missed, lookup
    WHERE missed.country_key <> '' AND lookup.country_key <> ''
      AND abs(length(missed.country_key) - length(lookup.country_key)) <= 2
),
nearest_keys AS (
    SELECT country_key, nearest_key, distance FROM distances WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY country_key ORDER BY distance, nearest_key) = 1
)
