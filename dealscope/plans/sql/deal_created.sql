-- Creation events; the creation time is the change time.
SELECT deal_id, change_time AS deal_change_ts, change_time AS deal_add_time
FROM deal_changes WHERE changed_field_key = 'add_time'
