-- Activities per assignee and due month with completion counts.
SELECT assigned_to_user, strftime(due_to, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS activities,
       CAST(count(*) FILTER (WHERE done) AS BIGINT) AS done,
       CAST(count(*) FILTER (WHERE NOT done) AS BIGINT) AS not_done,
       CAST(count(*) FILTER (WHERE done IS NULL) AS BIGINT) AS unknown,
       CAST(count(DISTINCT deal_id) AS BIGINT) AS deals
FROM activity WHERE due_to IS NOT NULL GROUP BY 1, 2
