-- Share of the deals entering a stage in a month that enter the next one within 30 days.
WITH pairs AS (SELECT stage_id AS a, lead(stage_id) OVER (ORDER BY stage_id) AS b FROM stages),
entries AS (
    SELECT DISTINCT deal_id, change_time AS t, stage_id FROM deal_changes JOIN stages ON new_value = CAST(stage_id AS VARCHAR)
    WHERE changed_field_key = 'stage_id' AND deal_id IS NOT NULL AND change_time IS NOT NULL
), followed AS (
    SELECT e.deal_id, e.t, a, b, n.t AS reached
    FROM pairs JOIN entries e ON e.stage_id = a
    ASOF LEFT JOIN (SELECT deal_id, stage_id, t FROM entries) n ON n.deal_id = e.deal_id AND n.stage_id = b AND e.t <= n.t
    WHERE b IS NOT NULL
)
SELECT strftime(t, '%Y-%m') AS month, a AS from_stage, b AS to_stage, count(DISTINCT deal_id) AS deals_entered,
       count(DISTINCT deal_id) FILTER (reached <= t + INTERVAL 720 HOUR) AS deals_converted,
       deals_converted / deals_entered AS conversion_rate
FROM followed GROUP BY 1, 2, 3
