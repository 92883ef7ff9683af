SELECT 'parse_csv' AS namespace, 'bad_row_len' AS name, count(*) AS value
FROM csv_lines WHERE source_table = 'fan_csv_lines' AND len(fields) <> width
