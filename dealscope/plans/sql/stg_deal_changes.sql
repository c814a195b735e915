-- Staging view of the change log under the model's column names.
SELECT deal_id, change_time AS deal_change_ts, changed_field_key AS deal_changed_field,
       new_value AS deal_field_new_value
FROM deal_changes
