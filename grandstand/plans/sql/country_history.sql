WITH statements AS (
    SELECT country_key, NULL::TIMESTAMP AS valid_from, capital, continent, main_language, currency
    FROM lookup
    UNION ALL
    SELECT country_key, valid_from, capital, continent, main_language, currency
    FROM keyed_revisions WHERE valid_from IS NOT NULL
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY country_key, valid_from)
),
changes AS (
    SELECT * FROM statements
    QUALIFY (capital, continent, main_language, currency) IS DISTINCT FROM
            lag((capital, continent, main_language, currency))
                OVER (PARTITION BY country_key ORDER BY valid_from NULLS FIRST)
)
SELECT country_key, (row_number() OVER timeline)::INTEGER AS version_no, valid_from,
       lead(valid_from) OVER timeline AS valid_to, capital, continent, main_language, currency
FROM changes
WINDOW timeline AS (PARTITION BY country_key ORDER BY valid_from NULLS FIRST)
