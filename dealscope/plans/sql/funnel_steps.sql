-- The ordered funnel definition: stages plus the two sales-call steps, numbered by sort key.
SELECT CAST(row_number() OVER (ORDER BY sort_key, stage_step) AS BIGINT) AS stage_id,
       stage_step, stage_kpi_name, stage_fk, activity_fk
FROM (
    SELECT CAST(stage_id AS VARCHAR) AS stage_step, stage_name AS stage_kpi_name,
           CAST(stage_id AS VARCHAR) AS stage_fk, '' AS activity_fk, CAST(stage_id AS DECIMAL(11, 1)) AS sort_key
    FROM stages
    UNION ALL SELECT '2.1', 'Sales Call 1', '', 'meeting', 2.5
    UNION ALL SELECT '3.1', 'Sales Call 2', '', 'sc_2', 3.5
)
