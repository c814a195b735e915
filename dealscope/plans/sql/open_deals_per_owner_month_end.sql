-- Open deals per current owner at each spine month's end (brute force over deals and months).
WITH bounds AS (
    SELECT min(t) AS lo, max(t) AS hi
    FROM (SELECT due_to AS t FROM activity UNION ALL SELECT change_time FROM deal_changes)
), months AS (
    SELECT m, m + INTERVAL 1 MONTH AS e
    FROM bounds, generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS g(m)
), c AS (SELECT * FROM deal_changes WHERE deal_id IS NOT NULL AND change_time IS NOT NULL),
life AS (
    SELECT deal_id, min(CASE WHEN changed_field_key = 'add_time' THEN change_time END) AS created,
           min(CASE WHEN changed_field_key = 'lost_reason' THEN change_time END) AS lost
    FROM c GROUP BY deal_id
), open_at AS (
    SELECT l.deal_id, months.m, months.e FROM life l, months
    WHERE l.created < months.e AND (l.lost IS NULL OR l.lost >= months.e)
), owner_at AS (
    SELECT o.deal_id, o.m, c.new_value AS owner_value,
           row_number() OVER (PARTITION BY o.deal_id, o.m ORDER BY c.change_time DESC NULLS LAST,
                                                               c.new_value DESC NULLS LAST) AS rn
    FROM open_at o LEFT JOIN c ON c.deal_id = o.deal_id AND c.changed_field_key = 'user_id' AND c.change_time < o.e
)
SELECT strftime(m, '%Y-%m') AS month, owner_value, CAST(count(DISTINCT deal_id) AS BIGINT) AS open_deals
FROM owner_at WHERE rn = 1 GROUP BY 1, 2
