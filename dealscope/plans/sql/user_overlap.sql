-- Assignee ids against logged owner ids read as integers.
WITH seen AS (
    SELECT assigned_to_user AS id, 'a' AS side FROM activity
    UNION ALL
    SELECT CAST(trim(new_value) AS BIGINT), 'c' FROM deal_changes WHERE changed_field_key = 'user_id'
), ids AS (
    -- A NULL id counts once for each side that has one.
    SELECT id, bool_or(side = 'a') AS in_a, bool_or(side = 'c') AS in_c
    FROM seen GROUP BY id, CASE WHEN id IS NULL THEN side END
)
SELECT CASE WHEN in_a AND in_c THEN 'Both' WHEN in_a OR id IS NULL THEN 'Activity user_id only' ELSE 'Stage change user_id only' END AS overlap_type,
       count(*) AS cnt
FROM ids GROUP BY 1
