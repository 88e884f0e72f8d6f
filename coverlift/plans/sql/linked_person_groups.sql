-- Each person's group, by passing the lowest number along the links until nothing changes.
WITH RECURSIVE links AS (
    SELECT owner_id AS person_id, insured_id AS other FROM demographics
    UNION SELECT insured_id, owner_id FROM demographics
), lowest (person_id, group_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM links WHERE person_id IS NOT NULL
    UNION ALL
    SELECT other, min(lowest.group_id)
    FROM lowest
    JOIN links USING (person_id)
    JOIN recurring.lowest AS known ON known.person_id = other AND known.group_id > lowest.group_id
    GROUP BY other
)
SELECT person_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
