-- Over-length text cells and option lists that are not valid JSON.
SELECT 'deal_changes' AS table_name, 'changed_field_key' AS column_name, changed_field_key AS value,
       CAST(length(changed_field_key) AS INTEGER) AS value_length
FROM deal_changes WHERE length(changed_field_key) > 50
UNION ALL
SELECT 'deal_changes', 'new_value', new_value, CAST(length(new_value) AS INTEGER) FROM deal_changes WHERE length(new_value) > 255
UNION ALL
SELECT 'users', 'name', name, CAST(length(name) AS INTEGER) FROM users WHERE length(name) > 255
UNION ALL
SELECT 'users', 'email', email, CAST(length(email) AS INTEGER) FROM users WHERE length(email) > 255
UNION ALL
SELECT 'deal_fields', 'field_key', field_key, CAST(length(field_key) AS INTEGER) FROM deal_fields WHERE length(field_key) > 50
UNION ALL
SELECT 'deal_fields', 'name', name, CAST(length(name) AS INTEGER) FROM deal_fields WHERE length(name) > 255
UNION ALL
SELECT 'deal_fields', 'field_value_options', field_value_options, CAST(length(field_value_options) AS INTEGER)
FROM deal_fields WHERE field_value_options IS NOT NULL AND NOT json_valid(field_value_options)
