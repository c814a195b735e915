-- Deal ids in activities only, in the change log only, or in both.
WITH seen AS (
    SELECT deal_id AS id, 'a' AS side FROM activity
    UNION ALL
    SELECT deal_id, 'c' FROM deal_changes
), ids AS (
    -- A NULL id counts once for each side that has one.
    SELECT id, bool_or(side = 'a') AS in_a, bool_or(side = 'c') AS in_c
    FROM seen GROUP BY id, CASE WHEN id IS NULL THEN side END
)
SELECT CASE WHEN in_a AND in_c THEN 'Both' WHEN in_a OR id IS NULL THEN 'Activity deal_id only' ELSE 'Stage change deal_id only' END AS overlap_type,
       count(*) AS cnt
FROM ids GROUP BY 1
