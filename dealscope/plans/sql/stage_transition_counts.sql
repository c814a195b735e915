-- Consecutive stage pairs per deal, counted as transitions and distinct deals.
WITH e AS (
    SELECT DISTINCT deal_id, new_value AS stage_value, change_time AS entered_at
    FROM deal_changes
    WHERE changed_field_key = 'stage_id' AND deal_id IS NOT NULL AND change_time IS NOT NULL
), n AS (
    SELECT deal_id, stage_value, entered_at,
           lead(entered_at) OVER w AS left_at, lead(stage_value) OVER w AS next_value,
           lead(1) OVER w AS has_next
    FROM e
    WINDOW w AS (PARTITION BY deal_id ORDER BY entered_at, stage_value NULLS FIRST)
)
SELECT stage_value AS from_stage, next_value AS to_stage, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT deal_id) AS BIGINT) AS deals
FROM n WHERE has_next IS NOT NULL
GROUP BY 1, 2
