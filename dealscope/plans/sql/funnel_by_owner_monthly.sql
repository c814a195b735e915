-- Distinct deals entering each pipeline stage per month, split by owner at entry.
WITH e AS (
    SELECT DISTINCT deal_id, new_value AS stage_value, change_time AS entered_at
    FROM deal_changes
    WHERE changed_field_key = 'stage_id' AND deal_id IS NOT NULL AND change_time IS NOT NULL
), o AS (
    SELECT deal_id, new_value AS owner_value, change_time AS owner_set_at
    FROM deal_changes
    WHERE changed_field_key = 'user_id' AND deal_id IS NOT NULL AND change_time IS NOT NULL
), m AS (
    SELECT e.deal_id, e.stage_value, e.entered_at, o.owner_value, o.owner_set_at,
           row_number() OVER (PARTITION BY e.deal_id, e.stage_value, e.entered_at
                              ORDER BY o.owner_set_at DESC NULLS LAST, o.owner_value DESC NULLS LAST) AS rn
    FROM e LEFT JOIN o ON o.deal_id = e.deal_id AND o.owner_set_at <= e.entered_at
), a AS (SELECT deal_id, stage_value, entered_at, owner_value, owner_set_at FROM m WHERE rn = 1)
SELECT strftime(a.entered_at, '%Y-%m') AS month, a.owner_value, a.stage_value AS funnel_step,
       s.stage_name AS kpi_name, CAST(count(DISTINCT a.deal_id) AS BIGINT) AS deals_count
FROM a JOIN stages s ON a.stage_value = CAST(s.stage_id AS VARCHAR)
GROUP BY 1, 2, 3, 4
