-- Completed sales calls of active types with due month and funnel step.
WITH steps AS (
    SELECT CAST(row_number() OVER (ORDER BY sort_key, stage_step) AS BIGINT) AS stage_id,
           stage_step, stage_kpi_name, stage_fk, activity_fk
    FROM (
        SELECT CAST(stage_id AS VARCHAR) AS stage_step, stage_name AS stage_kpi_name,
               CAST(stage_id AS VARCHAR) AS stage_fk, '' AS activity_fk, CAST(stage_id AS DECIMAL(11, 1)) AS sort_key
        FROM stages
        UNION ALL SELECT '2.1', 'Sales Call 1', '', 'meeting', 2.5
        UNION ALL SELECT '3.1', 'Sales Call 2', '', 'sc_2', 3.5
    )
)
SELECT a.activity_id, a.deal_id, a.due_to AS activity_due_date, a.assigned_to_user AS activity_user,
       CAST(date_trunc('month', a.due_to) AS TIMESTAMP) AS activity_due_month,
       s.stage_step, s.stage_id, s.stage_kpi_name
FROM activity a
JOIN activity_types t ON a.type = t.type
JOIN steps s ON s.activity_fk = a.type AND s.activity_fk <> ''
WHERE a.done AND lower(t.active) = 'yes'
