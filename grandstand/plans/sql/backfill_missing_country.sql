WITH usual AS (
    SELECT fan_id, country_key, country, continent FROM located WHERE matched
    GROUP BY fan_id, country_key, country, continent
    QUALIFY row_number() OVER (PARTITION BY fan_id ORDER BY count(*) DESC, country_key) = 1
)
SELECT fan_id, race_id, event_time, viewer_country,
       CASE WHEN matched THEN 'reported' WHEN usual.country_key IS NOT NULL THEN 'inferred'
            ELSE 'none' END AS origin,
       if(matched, located.country, usual.country) AS country,
       if(matched, located.continent, usual.continent) AS continent
FROM located LEFT JOIN usual USING (fan_id)
