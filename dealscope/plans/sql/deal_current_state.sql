-- Each deal's latest stage, owner and lost reason; latest time wins, ties to the largest text, NULL lowest.
WITH d AS (SELECT DISTINCT deal_id FROM deal_changes WHERE deal_id IS NOT NULL),
pick AS (
    SELECT deal_id, changed_field_key AS k, new_value AS v, change_time AS t,
           row_number() OVER (PARTITION BY deal_id, changed_field_key
                              ORDER BY change_time DESC, new_value DESC NULLS LAST) AS rn
    FROM deal_changes
    WHERE deal_id IS NOT NULL AND change_time IS NOT NULL AND changed_field_key IN ('stage_id', 'user_id', 'lost_reason')
)
SELECT d.deal_id, s.v AS current_stage, s.t AS stage_since, o.v AS current_owner, l.v AS lost_reason,
       (SELECT max(change_time) FROM deal_changes c WHERE c.deal_id = d.deal_id) AS last_change_time
FROM d
LEFT JOIN pick s ON s.deal_id = d.deal_id AND s.k = 'stage_id' AND s.rn = 1
LEFT JOIN pick o ON o.deal_id = d.deal_id AND o.k = 'user_id' AND o.rn = 1
LEFT JOIN pick l ON l.deal_id = d.deal_id AND l.k = 'lost_reason' AND l.rn = 1
