SELECT country_key, country, capital, continent, main_language, currency FROM lookup
