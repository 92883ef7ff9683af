WITH observed AS (
    SELECT country_key,
           [gdp, population, growth_rate, life_expectancy, median_age, urban_share] AS figures,
           [count(*) FILTER (prediction_clicked) / count(*),
            count(*) FILTER (merchandising_clicked) / count(*)] AS rates
    FROM located WHERE matched
    GROUP BY 1, 2
),
indicators(figure_no, indicator) AS (VALUES
    (1, 'gdp'), (2, 'population'), (3, 'growth_rate'), (4, 'life_expectancy'), (5, 'median_age'),
    (6, 'urban_share')
),
metrics(rate_no, metric) AS (VALUES (1, 'prediction_rate'), (2, 'merch_rate')),
points AS (
    SELECT indicator, metric, figures[figure_no] AS text, {number:text} AS x, rates[rate_no] AS y
    FROM indicators CROSS JOIN metrics LEFT JOIN observed ON true
)
SELECT indicator, metric, count(x) AS country_count, nullif(corr(x, y), 'NaN') AS correlation
FROM points
GROUP BY ALL
