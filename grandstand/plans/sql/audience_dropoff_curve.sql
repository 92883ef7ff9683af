WITH watched AS (
    SELECT race, fan_id, sum(if(seconds_watched > 0, seconds_watched, 0)) AS seconds
    FROM kept WHERE race IS NOT NULL AND fan_id IS NOT NULL
    GROUP BY ALL
)
SELECT race, mark::INTEGER AS minute_mark, count(*) AS fans,
       count(*) FILTER (seconds >= 60 * mark) AS fans_reaching, fans_reaching / fans AS share
FROM watched, range(10, 121, 10) AS marks(mark)
GROUP BY race, mark
