-- A change time more than a day after the deal's previous one opens a session; sessions are numbered by counting those.
WITH t AS (
    SELECT DISTINCT deal_id, change_time FROM deal_changes WHERE deal_id IS NOT NULL AND change_time IS NOT NULL
), marked AS (
    SELECT *, change_time - lag(change_time) OVER (PARTITION BY deal_id ORDER BY change_time) > INTERVAL 24 HOUR AS opens FROM t
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY deal_id ORDER BY change_time) AS session FROM marked
)
SELECT deal_id, min(change_time) AS started_at, max(change_time) AS ended_at, count(*) AS change_times
FROM numbered GROUP BY deal_id, session
