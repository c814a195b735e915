-- Owner-to-owner handoffs between consecutive owner-change instants of each deal.
WITH o AS (
    SELECT deal_id, change_time, max(new_value) AS owner_value
    FROM deal_changes
    WHERE changed_field_key = 'user_id' AND deal_id IS NOT NULL AND change_time IS NOT NULL
    GROUP BY deal_id, change_time
), n AS (
    SELECT deal_id, owner_value, lead(owner_value) OVER w AS next_owner, lead(1) OVER w AS has_next
    FROM o WINDOW w AS (PARTITION BY deal_id ORDER BY change_time)
)
SELECT owner_value AS from_owner, next_owner AS to_owner, CAST(count(*) AS BIGINT) AS handoffs,
       CAST(count(DISTINCT deal_id) AS BIGINT) AS deals
FROM n
WHERE has_next IS NOT NULL AND owner_value IS DISTINCT FROM next_owner
GROUP BY 1, 2
