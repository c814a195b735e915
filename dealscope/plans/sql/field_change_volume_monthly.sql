-- Change-log rows and distinct deals per month and field.
SELECT strftime(change_time, '%Y-%m') AS month, changed_field_key, CAST(count(*) AS BIGINT) AS changes,
       CAST(count(DISTINCT deal_id) AS BIGINT) AS deals
FROM deal_changes WHERE change_time IS NOT NULL GROUP BY 1, 2
