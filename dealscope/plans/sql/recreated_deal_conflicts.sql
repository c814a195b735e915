-- Reused deal ids that also show backward stage moves.
WITH rc AS (
    SELECT deal_id, count(*) AS cnt FROM deal_changes WHERE changed_field_key = 'add_time'
    GROUP BY deal_id HAVING count(*) > 1
), s AS (
    SELECT deal_id, change_time, CAST(trim(new_value) AS INTEGER) AS v FROM deal_changes WHERE changed_field_key = 'stage_id'
), l AS (
    SELECT deal_id, v, lag(v) OVER (PARTITION BY deal_id ORDER BY change_time ASC NULLS LAST, v ASC NULLS LAST) AS pv FROM s
), sr AS (SELECT deal_id, count(*) AS n FROM l WHERE v < pv GROUP BY deal_id)
SELECT rc.deal_id, CAST(rc.cnt AS BIGINT) AS creations, CAST(sr.n AS BIGINT) AS count_violations
FROM rc JOIN sr ON rc.deal_id = sr.deal_id
