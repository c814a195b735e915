-- Deals whose last owner change is later than their first change of another business field.
SELECT deal_id,
       max(change_time) FILTER (changed_field_key = 'user_id') AS max_add_time,
       min(change_time) FILTER (changed_field_key NOT IN ('user_id', 'add_time')) AS min_non_add_time,
       true AS add_time_comes_later
FROM deal_changes
WHERE deal_id IS NOT NULL
GROUP BY deal_id
HAVING max_add_time > min_non_add_time
