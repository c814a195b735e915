-- Repeated non-NULL activity ids.
SELECT activity_id AS value, CAST(count(*) AS BIGINT) AS n FROM activity
WHERE activity_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
