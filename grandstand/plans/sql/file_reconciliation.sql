SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (verdict = 'blank') AS blank_lines,
       count(*) FILTER (verdict = 'invalid') AS invalid_lines,
       count(*) FILTER (excluded) AS excluded,
       count(*) FILTER (NOT excluded AND found) AS matched,
       count(*) FILTER (NOT excluded AND found IS NULL) AS unmatched
FROM json_lines
LEFT JOIN json_events USING (file_name, line_no)
LEFT JOIN (SELECT country_key, true AS found FROM edition) USING (country_key)
GROUP BY file_name
