-- Time spent at each logged stage until the deal's next stage change.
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
SELECT deal_id, stage_value, entered_at, left_at,
       CAST((epoch_us(left_at) - epoch_us(entered_at)) AS DOUBLE) / 3600000000.0 AS duration_hours
FROM n
