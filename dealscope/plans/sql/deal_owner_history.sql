-- Owner assignments with the owner's details, matched on the id written as text.
SELECT c.deal_id, c.change_time AS deal_change_ts, u.id AS deal_user_id, u.name AS deal_user_name,
       u.email AS deal_user_email
FROM deal_changes c LEFT JOIN users u ON c.new_value = CAST(u.id AS VARCHAR)
WHERE c.changed_field_key = 'user_id'
