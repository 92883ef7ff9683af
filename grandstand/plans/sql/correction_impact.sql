WITH reports AS (
    SELECT *, count(*) OVER one_view AS reports,
           row_number() OVER (
               one_view ORDER BY delivered_at, seconds_watched NULLS FIRST,
                                 merchandising_clicked NULLS FIRST, prediction_clicked NULLS FIRST
           ) AS place
    FROM kept
    WHERE fan_id IS NOT NULL AND race IS NOT NULL AND event_at IS NOT NULL
    WINDOW one_view AS (PARTITION BY fan_id, race, event_at)
),
changes AS (
    SELECT race, new.delivered_at,
           (old.seconds_watched, old.prediction_clicked, old.merchandising_clicked)
               IS DISTINCT FROM
               (new.seconds_watched, new.prediction_clicked, new.merchandising_clicked) AS corrected,
           coalesce(new.seconds_watched, 0) - coalesce(old.seconds_watched, 0) AS seconds,
           (new.prediction_clicked IS TRUE)::INT - (old.prediction_clicked IS TRUE)::INT
               AS predictions,
           (new.merchandising_clicked IS TRUE)::INT - (old.merchandising_clicked IS TRUE)::INT
               AS merch_clicks
    FROM reports AS old JOIN reports AS new USING (fan_id, race, event_at)
    WHERE old.place = 1 AND new.place = new.reports
)
SELECT race, count(*) AS views, count(*) FILTER (corrected) AS corrected_views,
       sum(seconds)::BIGINT AS seconds_change, sum(predictions)::BIGINT AS predictions_change,
       sum(merch_clicks)::BIGINT AS merch_clicks_change,
       max(delivered_at) FILTER (corrected) AS settled_at
FROM changes
GROUP BY race
