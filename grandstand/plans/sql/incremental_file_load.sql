SELECT file_name, if(max(fan_lines.delivered_at) < DATE '2026-04-27', 1, 2) AS load_no,
       count(*) AS total_lines, count(*) FILTER (NOT excluded) AS records,
       count(*) FILTER (NOT excluded AND found) AS matched
FROM fan_lines
LEFT JOIN json_events USING (file_name, line_no)
LEFT JOIN (SELECT country_key, true AS found FROM edition) USING (country_key)
GROUP BY file_name
