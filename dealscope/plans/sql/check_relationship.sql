-- Activities assigned to an id missing from the user directory.
SELECT a.* FROM activity a
WHERE a.assigned_to_user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = a.assigned_to_user)
