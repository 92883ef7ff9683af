WITH traced AS (
    SELECT file_name,
           first(file_name) OVER (PARTITION BY line_text ORDER BY delivered_at, file_name)
               AS earlier_file
    FROM json_lines WHERE verdict <> 'blank'
)
SELECT file_name, earlier_file, count(*) AS repeated_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM traced
GROUP BY file_name, earlier_file
QUALIFY earlier_file <> file_name AND share >= 0.5
