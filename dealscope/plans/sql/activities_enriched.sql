-- Activities with their type's active flag as a boolean (exact type match, left join).
SELECT a.activity_id, lower(t.active) = 'yes' AS is_activity_active, a.assigned_to_user AS activity_user,
       a.deal_id, a.done AS is_activity_done, a.due_to AS activity_due_date, a.type AS activity_type
FROM activity a LEFT JOIN activity_types t ON a.type = t.type
