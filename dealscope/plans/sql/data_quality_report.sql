-- Failures of the 36 declared source checks, one row per check.
SELECT 'users' AS table_name, 'id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM users
UNION ALL SELECT 'users', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM users
UNION ALL SELECT 'users', 'email', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM users
UNION ALL SELECT 'users', 'modified', 'not_null', count(*) FILTER (WHERE modified IS NULL) FROM users
UNION ALL SELECT 'users', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'deal_fields', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM deal_fields
UNION ALL SELECT 'deal_fields', 'field_key', 'not_null', count(*) FILTER (WHERE field_key IS NULL) FROM deal_fields
UNION ALL SELECT 'deal_fields', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM deal_fields
UNION ALL SELECT 'deal_fields', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM deal_fields WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'deal_fields', 'field_key', 'unique', (SELECT count(*) FROM (SELECT field_key FROM deal_fields WHERE field_key IS NOT NULL GROUP BY field_key HAVING count(*) > 1))
UNION ALL SELECT 'deal_fields', 'name', 'unique', (SELECT count(*) FROM (SELECT name FROM deal_fields WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1))
UNION ALL SELECT 'stages', 'stage_id', 'not_null', count(*) FILTER (WHERE stage_id IS NULL) FROM stages
UNION ALL SELECT 'stages', 'stage_name', 'not_null', count(*) FILTER (WHERE stage_name IS NULL) FROM stages
UNION ALL SELECT 'stages', 'stage_id', 'unique', (SELECT count(*) FROM (SELECT stage_id FROM stages WHERE stage_id IS NOT NULL GROUP BY stage_id HAVING count(*) > 1))
UNION ALL SELECT 'deal_changes', 'deal_id', 'not_null', count(*) FILTER (WHERE deal_id IS NULL) FROM deal_changes
UNION ALL SELECT 'deal_changes', 'change_time', 'not_null', count(*) FILTER (WHERE change_time IS NULL) FROM deal_changes
UNION ALL SELECT 'deal_changes', 'changed_field_key', 'not_null', count(*) FILTER (WHERE changed_field_key IS NULL) FROM deal_changes
UNION ALL SELECT 'deal_changes', 'new_value', 'not_null', count(*) FILTER (WHERE new_value IS NULL) FROM deal_changes
UNION ALL SELECT 'deal_changes', 'changed_field_key', 'relationships',
    (SELECT count(*) FROM deal_changes c WHERE c.changed_field_key IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM deal_fields f WHERE f.field_key = c.changed_field_key))
UNION ALL SELECT 'activity_types', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM activity_types
UNION ALL SELECT 'activity_types', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM activity_types
UNION ALL SELECT 'activity_types', 'active', 'not_null', count(*) FILTER (WHERE active IS NULL) FROM activity_types
UNION ALL SELECT 'activity_types', 'type', 'not_null', count(*) FILTER (WHERE type IS NULL) FROM activity_types
UNION ALL SELECT 'activity_types', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM activity_types WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'activity_types', 'type', 'unique', (SELECT count(*) FROM (SELECT type FROM activity_types WHERE type IS NOT NULL GROUP BY type HAVING count(*) > 1))
UNION ALL SELECT 'activity_types', 'active', 'accepted_values',
    (SELECT count(DISTINCT lower(active)) FROM activity_types WHERE active IS NOT NULL AND lower(active) NOT IN ('yes', 'no'))
UNION ALL SELECT 'activity', 'activity_id', 'not_null', count(*) FILTER (WHERE activity_id IS NULL) FROM activity
UNION ALL SELECT 'activity', 'type', 'not_null', count(*) FILTER (WHERE type IS NULL) FROM activity
UNION ALL SELECT 'activity', 'assigned_to_user', 'not_null', count(*) FILTER (WHERE assigned_to_user IS NULL) FROM activity
UNION ALL SELECT 'activity', 'deal_id', 'not_null', count(*) FILTER (WHERE deal_id IS NULL) FROM activity
UNION ALL SELECT 'activity', 'done', 'not_null', count(*) FILTER (WHERE done IS NULL) FROM activity
UNION ALL SELECT 'activity', 'due_to', 'not_null', count(*) FILTER (WHERE due_to IS NULL) FROM activity
UNION ALL SELECT 'activity', 'activity_id', 'unique', (SELECT count(*) FROM (SELECT activity_id FROM activity WHERE activity_id IS NOT NULL GROUP BY activity_id HAVING count(*) > 1))
UNION ALL SELECT 'activity', 'done', 'accepted_values',
    (SELECT count(DISTINCT CAST(done AS VARCHAR)) FROM activity WHERE done IS NOT NULL AND CAST(done AS VARCHAR) NOT IN ('true', 'false'))
UNION ALL SELECT 'activity', 'type', 'relationships',
    (SELECT count(*) FROM activity a WHERE a.type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM activity_types t WHERE t.type = a.type))
UNION ALL SELECT 'activity', 'assigned_to_user', 'relationships',
    (SELECT count(*) FROM activity a WHERE a.assigned_to_user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = a.assigned_to_user))
