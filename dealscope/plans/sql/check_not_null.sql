-- Change-log rows without a change time.
SELECT * FROM deal_changes WHERE change_time IS NULL
