WITH audiences AS (
    SELECT race, country_key, country, count(DISTINCT fan_id) AS fans, count(*) AS events
    FROM located WHERE matched AND race IS NOT NULL AND fan_id IS NOT NULL
    GROUP BY ALL
)
SELECT race,
       (row_number() OVER (PARTITION BY race ORDER BY fans DESC, country_key))::INTEGER AS place,
       country_key, country, fans, events
FROM audiences
QUALIFY place <= 3
