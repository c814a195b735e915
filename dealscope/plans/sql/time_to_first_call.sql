-- Hours from a deal's first creation to its first completed Sales Call 1 at or after it.
WITH created AS (
    SELECT deal_id, min(change_time) AS created_at FROM deal_changes
    WHERE changed_field_key = 'add_time' AND deal_id IS NOT NULL AND change_time IS NOT NULL GROUP BY 1
), calls AS (
    SELECT a.deal_id, a.due_to FROM activity a JOIN activity_types t ON a.type = t.type
    WHERE a.type = 'meeting' AND a.done AND lower(t.active) = 'yes' AND a.deal_id IS NOT NULL AND a.due_to IS NOT NULL
)
SELECT c.deal_id, c.created_at, min(k.due_to) AS first_call_at,
       CAST(epoch_us(min(k.due_to)) - epoch_us(c.created_at) AS DOUBLE) / 3600000000.0 AS hours_to_first_call
FROM created c JOIN calls k ON k.deal_id = c.deal_id AND k.due_to >= c.created_at
GROUP BY 1, 2
