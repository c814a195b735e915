-- Names used by more than one user record.
SELECT name, CAST(count(*) AS BIGINT) AS cnt FROM users GROUP BY name HAVING count(*) > 1
