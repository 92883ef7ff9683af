WITH activity AS (
    SELECT fan_id, date_trunc('week', event_at)::DATE AS monday
    FROM kept WHERE fan_id IS NOT NULL AND event_at IS NOT NULL
),
cohorts AS (
    SELECT fan_id, min(monday) AS cohort_week,
           count(*) OVER (PARTITION BY min(monday)) AS cohort_fans
    FROM activity GROUP BY fan_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT fan_id) AS active_fans, cohort_fans, active_fans / cohort_fans AS retention
FROM activity JOIN cohorts USING (fan_id)
GROUP BY cohort_week, weeks_since, cohort_fans
