-- Share of deals still in a stage after n full days, open stays included.
WITH r AS (SELECT * FROM deal_changes WHERE deal_id IS NOT NULL AND change_time IS NOT NULL),
stay AS (
    SELECT DISTINCT s.stage_id, r.deal_id, r.change_time,
           (SELECT min(n.change_time) FROM r AS n WHERE n.deal_id = r.deal_id AND n.change_time > r.change_time
            AND n.changed_field_key IN ('stage_id', 'lost_reason')) AS ended
    FROM r JOIN stages AS s ON r.changed_field_key = 'stage_id' AND r.new_value = CAST(s.stage_id AS VARCHAR)
), long AS (
    SELECT stage_id, ended, CAST(floor(epoch(coalesce(ended, (SELECT max(change_time) FROM r)) - change_time) / 86400) AS INTEGER) AS day FROM stay
), exits AS (SELECT stage_id, day, count(*) AS exits FROM long WHERE ended IS NOT NULL GROUP BY ALL),
risk AS (
    SELECT *, (SELECT count(*) FROM long AS l WHERE l.stage_id = e.stage_id AND l.day >= e.day) AS at_risk FROM exits AS e
)
SELECT stage_id, day, at_risk, exits,
       (SELECT product(1 - o.exits / o.at_risk) FROM risk AS o WHERE o.stage_id = r.stage_id AND o.day <= r.day) AS survival
FROM risk AS r
