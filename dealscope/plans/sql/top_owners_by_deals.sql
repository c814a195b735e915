-- The twenty owners logged on the most distinct deals.
WITH o AS (
    SELECT new_value AS owner_value, count(DISTINCT deal_id) AS deals FROM deal_changes
    WHERE changed_field_key = 'user_id' AND deal_id IS NOT NULL AND new_value IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY deals DESC, owner_value) AS INTEGER) AS rank, owner_value,
       CAST(deals AS BIGINT) AS deals
FROM o ORDER BY deals DESC, owner_value LIMIT 20
