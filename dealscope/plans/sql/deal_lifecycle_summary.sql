-- One row per deal in either fact: creation, stage reach, loss and activity counts.
WITH ids AS (
    SELECT deal_id FROM deal_changes WHERE deal_id IS NOT NULL
    UNION SELECT deal_id FROM activity WHERE deal_id IS NOT NULL
), log AS (
    SELECT c.deal_id,
           min(CASE WHEN changed_field_key = 'add_time' THEN change_time END) AS created_at,
           count(DISTINCT CASE WHEN changed_field_key = 'add_time' THEN change_time END) AS creations,
           max(CASE WHEN changed_field_key = 'stage_id' THEN s.stage_id END) AS highest_stage,
           bool_or(changed_field_key = 'lost_reason') AS is_lost,
           max(CASE WHEN changed_field_key = 'lost_reason' THEN change_time END) AS lost_at
    FROM deal_changes c LEFT JOIN stages s ON c.new_value = CAST(s.stage_id AS VARCHAR)
    WHERE c.deal_id IS NOT NULL GROUP BY c.deal_id
), acts AS (
    SELECT deal_id, count(*) AS n, count(*) FILTER (WHERE done) AS d FROM activity WHERE deal_id IS NOT NULL GROUP BY 1
)
SELECT ids.deal_id, log.created_at, CAST(coalesce(log.creations, 0) AS BIGINT) AS creations,
       CAST(log.highest_stage AS INTEGER) AS highest_stage, coalesce(log.is_lost, false) AS is_lost, log.lost_at,
       CAST(coalesce(acts.n, 0) AS BIGINT) AS activities, CAST(coalesce(acts.d, 0) AS BIGINT) AS done_activities
FROM ids LEFT JOIN log ON log.deal_id = ids.deal_id LEFT JOIN acts ON acts.deal_id = ids.deal_id
