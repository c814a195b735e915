-- For each creation-month cohort, how many deals ever reached each stage.
WITH c AS (
    SELECT deal_id, strftime(min(change_time), '%Y-%m') AS cohort_month
    FROM deal_changes
    WHERE changed_field_key = 'add_time' AND deal_id IS NOT NULL AND change_time IS NOT NULL
    GROUP BY deal_id
), sizes AS (SELECT cohort_month, count(*) AS deals_created FROM c GROUP BY 1),
r AS (
    SELECT DISTINCT deal_id, new_value FROM deal_changes WHERE changed_field_key = 'stage_id' AND deal_id IS NOT NULL
), reached AS (
    SELECT c.cohort_month, s.stage_id, count(*) AS n
    FROM r JOIN c ON r.deal_id = c.deal_id JOIN stages s ON r.new_value = CAST(s.stage_id AS VARCHAR)
    GROUP BY 1, 2
)
SELECT z.cohort_month, CAST(s.stage_id AS VARCHAR) AS funnel_step, s.stage_name AS kpi_name,
       CAST(z.deals_created AS BIGINT) AS deals_created, CAST(coalesce(reached.n, 0) AS BIGINT) AS deals_reached
FROM sizes z CROSS JOIN stages s
LEFT JOIN reached ON reached.cohort_month = z.cohort_month AND reached.stage_id = s.stage_id
