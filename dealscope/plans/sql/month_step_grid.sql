-- Every spine month paired with every funnel position.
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
),
bounds AS (
    SELECT min(t) AS lo, max(t) AS hi
    FROM (SELECT due_to AS t FROM activity UNION ALL SELECT change_time FROM deal_changes)
)
SELECT strftime(m, '%Y-%m') AS dt_month_string, s.stage_id
FROM bounds, generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS g(m), steps s
