-- E-mail addresses used by more than one user record.
SELECT email, CAST(count(*) AS BIGINT) AS cnt FROM users GROUP BY email HAVING count(*) > 1
