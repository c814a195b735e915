-- Activity ids that are NULL or repeated.
SELECT activity_id, CAST(count(*) AS BIGINT) AS n FROM activity
GROUP BY activity_id HAVING activity_id IS NULL OR count(*) > 1
