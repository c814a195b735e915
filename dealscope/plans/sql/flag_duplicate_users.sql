-- Every user row with the counts of its exact name and e-mail.
WITH n AS (SELECT name, count(*) AS c FROM users WHERE name IS NOT NULL GROUP BY 1),
     e AS (SELECT email, count(*) AS c FROM users WHERE email IS NOT NULL GROUP BY 1)
SELECT u.id AS user_id, CAST(n.c AS BIGINT) AS name_count, CAST(e.c AS BIGINT) AS email_count,
       coalesce(n.c > 1, false) OR coalesce(e.c > 1, false) AS is_duplicate
FROM users u LEFT JOIN n ON u.name = n.name LEFT JOIN e ON u.email = e.email
