SELECT country_key, count(*) AS country_rows,
       count(DISTINCT (capital, continent, main_language, currency)) AS variants,
       max(row_no) AS winning_row_no,
       (SELECT count(*) FROM kept WHERE kept.country_key = keyed_countries.country_key) AS events
FROM keyed_countries
GROUP BY country_key
HAVING variants > 1
