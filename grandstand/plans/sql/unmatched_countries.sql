SELECT * FROM missed LEFT JOIN nearest_keys USING (country_key)
