WITH contents AS (
    SELECT file_name, list(line_text ORDER BY line_text) AS lines, max(delivered_at) AS delivered_at
    FROM fan_lines GROUP BY file_name
)
SELECT file_name,
       first(file_name) OVER (PARTITION BY lines ORDER BY delivered_at, file_name) AS original_file,
       len(lines) AS total_lines
FROM contents
QUALIFY file_name <> original_file
