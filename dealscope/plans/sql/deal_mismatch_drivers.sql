-- Deals per slice of each table, and those that the other table lacks.
WITH s AS (
    SELECT 'activity' AS source_table, 'type' AS dimension, type AS slice_value, deal_id FROM activity
    UNION SELECT 'activity', 'assigned_to_user', CAST(assigned_to_user AS VARCHAR), deal_id FROM activity
    UNION SELECT 'activity', 'month', strftime(due_to, '%Y-%m'), deal_id FROM activity
    UNION SELECT 'deal_changes', 'owner', new_value, deal_id FROM deal_changes WHERE changed_field_key = 'user_id'
    UNION SELECT 'deal_changes', 'month', strftime(change_time, '%Y-%m'), deal_id FROM deal_changes
), b AS (SELECT deal_id FROM activity INTERSECT SELECT deal_id FROM deal_changes)
SELECT source_table, dimension, slice_value, count(*) AS deals, count(*) FILTER (b.deal_id IS NULL) AS unmatched_deals,
       count(*) FILTER (b.deal_id IS NULL) / count(*) AS unmatched_share
FROM s LEFT JOIN b USING (deal_id) WHERE s.deal_id IS NOT NULL GROUP BY ALL
