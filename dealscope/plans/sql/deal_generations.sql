-- Reused deal ids split into lifecycles, one per distinct creation instant.
WITH r AS (
    SELECT DISTINCT deal_id, change_time, changed_field_key, new_value FROM deal_changes
    WHERE deal_id IS NOT NULL AND change_time IS NOT NULL
), s AS (SELECT DISTINCT deal_id, change_time FROM r WHERE changed_field_key = 'add_time'),
g AS (
    SELECT r.*, (SELECT count(*) FROM s WHERE s.deal_id = r.deal_id AND s.change_time <= r.change_time) AS gen
    FROM r
)
SELECT deal_id, CAST(gen AS INTEGER) AS generation,
       max(CASE WHEN changed_field_key = 'add_time' THEN change_time END) AS started_at,
       CAST(count(*) AS BIGINT) AS rows, max(change_time) AS last_change_at
FROM g GROUP BY 1, 2
