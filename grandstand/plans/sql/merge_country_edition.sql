SELECT * FROM merged_lookup
