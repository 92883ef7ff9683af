WITH forms AS (
    SELECT race, {plain:race_id} AS plain_form, count(DISTINCT race_id) AS spellings,
           count(*) AS events
    FROM typed_events WHERE race_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, events / sum(events) OVER (PARTITION BY race) AS share
FROM forms
QUALIFY count(*) OVER (PARTITION BY race) > 1
