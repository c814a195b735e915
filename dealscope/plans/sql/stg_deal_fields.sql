-- Staging view of the field catalogue under the model's column names.
SELECT id AS field_id, field_key, name AS field_name, field_value_options
FROM deal_fields
