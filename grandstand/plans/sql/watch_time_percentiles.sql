SELECT race, events, lengths[(events * 25 + 99) // 100] AS p25,
       lengths[(events * 50 + 99) // 100] AS p50, lengths[(events * 90 + 99) // 100] AS p90,
       lengths[(events * 99 + 99) // 100] AS p99
FROM (
    SELECT race, count(*) AS events, list(seconds_watched ORDER BY seconds_watched) AS lengths
    FROM kept WHERE seconds_watched IS NOT NULL
    GROUP BY race
)
