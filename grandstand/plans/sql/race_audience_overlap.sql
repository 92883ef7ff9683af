WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY race) AS fans
    FROM (SELECT DISTINCT race, fan_id FROM kept WHERE race IS NOT NULL AND fan_id IS NOT NULL)
),
pairs AS (
    SELECT this.race, other.race AS other_race, count(*) AS shared_fans,
           count(*) / (this.fans + other.fans - count(*)) AS similarity
    FROM audiences AS this JOIN audiences AS other USING (fan_id)
    WHERE this.race <> other.race
    GROUP BY this.race, other.race, this.fans, other.fans
)
SELECT race,
       (row_number() OVER (PARTITION BY race ORDER BY similarity DESC, other_race))::INT AS place,
       other_race, shared_fans, similarity
FROM pairs
QUALIFY place <= 5
