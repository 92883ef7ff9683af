WITH spoken AS (
    SELECT DISTINCT country_key, {key:piece} AS language_key
    FROM (SELECT country_key, unnest(split(main_language, ',')) AS piece FROM lookup)
    WHERE language_key <> ''
),
weighted AS (SELECT *, 1 / count(*) OVER (PARTITION BY country_key) AS weight FROM spoken)
SELECT language_key, count(*) AS events, count(DISTINCT fan_id) AS fans,
       count(DISTINCT country_key) AS country_count, fsum(weight) AS weighted_events
FROM kept JOIN weighted USING (country_key)
GROUP BY language_key
