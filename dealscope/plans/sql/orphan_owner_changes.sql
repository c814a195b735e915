-- Owner changes naming an unknown user or one without a usable name.
SELECT c.deal_id, c.change_time, c.changed_field_key, c.new_value, u.id, u.name, u.email, u.modified
FROM deal_changes c LEFT JOIN users u ON c.new_value = CAST(u.id AS VARCHAR)
WHERE c.changed_field_key = 'user_id' AND coalesce(u.name, '') = ''
