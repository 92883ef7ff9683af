SELECT event_at::DATE AS event_date, count(*) AS events,
       count(*) FILTER (delivered_at >= DATE '2026-04-21') AS added_events,
       count(*) FILTER (matched) AS matched, coalesce(sum(seconds_watched), 0)::BIGINT AS seconds
FROM located
GROUP BY 1
