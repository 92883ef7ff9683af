WITH fans AS (
    SELECT country_key, fan_id, count(*) AS events,
           sum(if(seconds_watched BETWEEN 1 AND 86400, seconds_watched, 0))::BIGINT AS seconds
    FROM located WHERE matched AND fan_id IS NOT NULL
    GROUP BY ALL
)
SELECT country_key,
       (row_number() OVER (PARTITION BY country_key ORDER BY seconds DESC, fan_id))::INT AS place,
       fan_id, seconds, events
FROM fans
QUALIFY place <= 10
