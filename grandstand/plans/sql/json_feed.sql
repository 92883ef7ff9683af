SELECT * EXCLUDE (delivered_at, keys, came_located) FROM json_rows
