SELECT json_lines.delivered_at::DATE AS delivery_date, count(*) AS total_lines,
       count(*) FILTER (verdict = 'blank') AS blank_lines,
       count(*) FILTER (verdict = 'invalid') AS invalid_lines,
       count(*) FILTER (excluded) AS excluded, count(*) FILTER (NOT excluded) AS kept,
       invalid_lines / total_lines AS invalid_share
FROM json_lines LEFT JOIN json_events USING (file_name, line_no)
GROUP BY 1
