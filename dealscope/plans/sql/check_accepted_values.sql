-- Activity-type flags other than yes/no after lower-casing.
SELECT lower(active) AS value, CAST(count(*) AS BIGINT) AS n FROM activity_types
WHERE active IS NOT NULL AND lower(active) NOT IN ('yes', 'no') GROUP BY 1
