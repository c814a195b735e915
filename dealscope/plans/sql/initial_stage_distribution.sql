-- Deals per first stage value. The smallest of (time, value) is the first row; flags put NULLs last.
SELECT first.v AS initial_deal_stage, count(*) AS cnt
FROM (
    SELECT min({'no_t': change_time IS NULL, 't': change_time, 'no_v': new_value IS NULL, 'v': new_value}) AS first
    FROM deal_changes WHERE changed_field_key = 'stage_id' GROUP BY deal_id
)
GROUP BY first.v
