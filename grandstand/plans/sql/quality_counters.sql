SELECT 'parse_json' AS namespace, 'invalid' AS name, count(*) AS value
FROM json_lines WHERE verdict = 'invalid'
UNION ALL
SELECT 'parse_csv', 'bad_row_len', count(*)
FROM csv_lines WHERE source_table = 'country_lines' AND len(fields) <> width
UNION ALL
SELECT 'filter', 'device_other', count(*) FROM json_events WHERE excluded
