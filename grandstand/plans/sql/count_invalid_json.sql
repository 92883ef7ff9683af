SELECT 'parse_json' AS namespace, 'invalid' AS name, count(*) AS value
FROM json_lines WHERE verdict = 'invalid'
