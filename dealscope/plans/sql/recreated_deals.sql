-- Deals with more than one creation row.
SELECT deal_id, CAST(count(*) AS BIGINT) AS cnt FROM deal_changes
WHERE changed_field_key = 'add_time' GROUP BY deal_id HAVING count(*) > 1
