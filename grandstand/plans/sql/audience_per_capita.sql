WITH markets AS (
    SELECT country_key, population, gdp, count(DISTINCT fan_id) AS fans
    FROM lookup LEFT JOIN kept USING (country_key)
    GROUP BY ALL
)
SELECT country_key, fans, {number:population} AS population_millions,
       if(population_millions > 0, fans / population_millions, NULL) AS fans_per_million,
       if(population_millions > 0, 1000 * {number:gdp} / population_millions, NULL)
           AS gdp_per_capita
FROM markets
