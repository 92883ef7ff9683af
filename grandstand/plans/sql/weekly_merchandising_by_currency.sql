WITH weekly AS (
    SELECT currency, date_trunc('week', event_at)::DATE AS week_start, count(*) AS events,
           count(*) FILTER (merchandising_clicked) AS merch_clicks,
           merch_clicks / events AS merch_rate
    FROM located WHERE event_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.*,
       max(other.merch_rate) FILTER (other.week_start = this.week_start - 7) AS previous_rate,
       sum(other.merch_clicks)::BIGINT AS clicks_to_date
FROM weekly AS this
JOIN weekly AS other
  ON other.currency IS NOT DISTINCT FROM this.currency AND other.week_start <= this.week_start
GROUP BY 1, 2, 3, 4, 5
