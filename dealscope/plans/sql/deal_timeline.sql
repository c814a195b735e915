-- Stage, owner and lost reason of every deal, from each logged change to the next.
WITH best AS (
    SELECT deal_id, change_time, changed_field_key AS f, max(new_value) AS v FROM deal_changes
    WHERE deal_id IS NOT NULL AND change_time IS NOT NULL AND changed_field_key IN ('stage_id', 'user_id', 'lost_reason')
    GROUP BY ALL
), wide AS (
    -- Wrapped in a list, a logged NULL differs from a field without a row.
    SELECT deal_id, change_time, any_value([v]) FILTER (f = 'stage_id') AS s, any_value([v]) FILTER (f = 'user_id') AS o,
           any_value([v]) FILTER (f = 'lost_reason') AS l
    FROM best GROUP BY ALL
)
SELECT deal_id, change_time AS valid_from, lead(change_time) OVER w AS valid_to,
       (last_value(s IGNORE NULLS) OVER w)[1] AS stage_value, (last_value(o IGNORE NULLS) OVER w)[1] AS owner_value,
       (last_value(l IGNORE NULLS) OVER w)[1] AS lost_reason
FROM wide WINDOW w AS (PARTITION BY deal_id ORDER BY change_time)
