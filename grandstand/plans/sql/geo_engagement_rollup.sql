SELECT CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent'
            ELSE 'total' END AS grain,
       continent, country, count(*) AS events, count(DISTINCT fan_id) AS fans,
       coalesce(sum(seconds_watched), 0)::BIGINT AS seconds,
       count(*) FILTER (prediction_clicked) AS predictions,
       count(*) FILTER (merchandising_clicked) AS merch_clicks
FROM located
GROUP BY ROLLUP (continent, country)
