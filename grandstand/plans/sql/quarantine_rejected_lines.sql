SELECT 'fan_lines' AS source_table, file_name, line_no,
       if(is_json, 'not_object', 'not_json') AS reason, line_text
FROM json_lines WHERE verdict = 'invalid'
UNION ALL
SELECT source_table, file_name, line_no,
       CASE WHEN {trimmed:line_text} = '' THEN 'blank_line'
            WHEN len(fields) < width THEN 'too_few_fields'
            ELSE 'too_many_fields' END,
       line_text
FROM csv_lines WHERE len(fields) <> width
