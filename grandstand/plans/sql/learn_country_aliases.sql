WITH usual AS (
    SELECT fan_id, country_key AS likely_key FROM located WHERE matched
    GROUP BY fan_id, country_key
    QUALIFY row_number() OVER (PARTITION BY fan_id ORDER BY count(*) DESC, country_key) = 1
),
votes AS (
    SELECT country_key, likely_key, count(DISTINCT fan_id) AS votes
    FROM located JOIN usual USING (fan_id)
    WHERE NOT matched AND country_key <> ''
    GROUP BY ALL
)
SELECT country_key, likely_key, (sum(votes) OVER one_name)::BIGINT AS fans,
       votes / sum(votes) OVER one_name AS agreement
FROM votes
WINDOW one_name AS (PARTITION BY country_key)
QUALIFY fans >= 2 AND agreement > 0.5
