-- Staging view of activity_types under the model's column names.
SELECT id AS activity_type_id, name AS activity_type_name, active AS is_activity_active, type AS activity_type
FROM activity_types
