-- Distinct deals entering each funnel position per entry month.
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
SELECT strftime(date_trunc('month', c.change_time), '%Y-%m') AS dt_month_string, s.stage_kpi_name, s.stage_id,
       CAST(count(DISTINCT c.deal_id) AS BIGINT) AS cnt_deals
FROM deal_changes c LEFT JOIN steps s ON c.new_value = s.stage_fk
WHERE c.changed_field_key = 'stage_id'
GROUP BY 1, 2, 3
