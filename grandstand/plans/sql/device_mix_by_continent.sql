SELECT continent, device, excluded, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY continent) AS share,
       avg(seconds_watched) AS mean_seconds
FROM typed_events LEFT JOIN lookup USING (country_key)
GROUP BY continent, device, excluded
