WITH views AS (
    SELECT *, merchandising_clicked AND event_at >=
              min(event_at) FILTER (prediction_clicked) OVER (PARTITION BY race, fan_id) AS converts
    FROM kept WHERE race IS NOT NULL AND fan_id IS NOT NULL AND event_at IS NOT NULL
)
SELECT race, count(DISTINCT fan_id) AS viewers,
       count(DISTINCT fan_id) FILTER (prediction_clicked) AS predictors,
       count(DISTINCT fan_id) FILTER (converts) AS converted,
       count(DISTINCT fan_id) FILTER (merchandising_clicked) - converted AS other_shoppers,
       converted / nullif(predictors, 0) AS conversion_rate
FROM views
GROUP BY race
