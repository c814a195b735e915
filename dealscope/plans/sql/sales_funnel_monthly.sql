-- The monthly funnel as a count over single facts: a deal that reached a step in a month. One fact without a deal
-- for every month and step makes the zeros.
WITH step(funnel_step, kpi_name) AS (
    SELECT CAST(stage_id AS VARCHAR), stage_name FROM stages UNION ALL VALUES ('2.1', 'Sales Call 1'), ('3.1', 'Sales Call 2')
), fact AS (
    -- A stage change; one to an empty stage counts for both calls.
    SELECT change_time AS t, unnest(CASE new_value WHEN '' THEN ['2.1', '3.1'] ELSE [new_value] END) AS funnel_step, deal_id, 'change' AS origin
    FROM deal_changes WHERE changed_field_key = 'stage_id' AND new_value NOT IN ('2.1', '3.1')
    UNION ALL
    SELECT due_to, CASE type WHEN 'meeting' THEN '2.1' ELSE '3.1' END, deal_id, 'call' FROM activity
    WHERE done AND type IN ('meeting', 'sc_2') AND type IN (SELECT type FROM activity_types WHERE lower(active) = 'yes')
    UNION ALL
    SELECT unnest(generate_series(date_trunc('month', min(t)), max(t), INTERVAL 1 MONTH)), funnel_step, NULL, 'none'
    FROM step, (SELECT change_time AS t FROM deal_changes UNION ALL SELECT due_to FROM activity) GROUP BY funnel_step
)
SELECT strftime(t, '%Y-%m') AS month, kpi_name, funnel_step, count(DISTINCT (origin, deal_id)) FILTER (deal_id IS NOT NULL) AS deals_count
FROM fact JOIN step USING (funnel_step) WHERE t IS NOT NULL GROUP BY ALL
