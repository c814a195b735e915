-- Stretches of 30 days or more without a change of a deal that is not lost.
WITH r AS (SELECT * FROM deal_changes WHERE deal_id IS NOT NULL AND change_time IS NOT NULL),
s AS (SELECT deal_id, change_time AS t, lead(change_time) OVER (PARTITION BY deal_id ORDER BY change_time) AS n
      FROM (SELECT DISTINCT deal_id, change_time FROM r))
SELECT deal_id, t AS last_change_time, n AS resumed_at,
       (SELECT new_value FROM r WHERE r.deal_id = s.deal_id AND change_time <= t AND changed_field_key = 'user_id'
        ORDER BY change_time DESC, new_value DESC NULLS LAST LIMIT 1) AS owner_value
FROM s
WHERE coalesce(n, (SELECT max(change_time) FROM deal_changes)) >= t + INTERVAL 30 DAY
  AND NOT EXISTS (FROM r WHERE r.deal_id = s.deal_id AND change_time <= t AND changed_field_key = 'lost_reason')
