-- Per deal, how often the integer stage is below the one logged just before it.
WITH s AS (
    SELECT deal_id, change_time, CAST(trim(new_value) AS INTEGER) AS v
    FROM deal_changes WHERE changed_field_key = 'stage_id'
), l AS (
    SELECT deal_id, v, lag(v) OVER (PARTITION BY deal_id ORDER BY change_time ASC NULLS LAST, v ASC NULLS LAST) AS pv
    FROM s
)
SELECT deal_id, CAST(count(*) AS BIGINT) AS count_violations FROM l WHERE v < pv GROUP BY deal_id
