-- Activities whose assignee is unknown or has a NULL or empty name.
SELECT a.activity_id, a.type, a.assigned_to_user, a.deal_id, a.done, a.due_to, u.id, u.name, u.email, u.modified
FROM activity a LEFT JOIN users u ON a.assigned_to_user = u.id
WHERE coalesce(u.name, '') = ''
