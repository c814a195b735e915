-- Distinct deals lost per month and reason code / label.
SELECT strftime(change_time, '%Y-%m') AS month, CAST(trim(new_value) AS INTEGER) AS deal_lost_reason,
       CASE new_value WHEN '1' THEN 'Customer Not Ready' WHEN '2' THEN 'Pricing Issues'
            WHEN '3' THEN 'Unreachable Customer' WHEN '4' THEN 'Product Mismatch'
            WHEN '5' THEN 'Duplicate Entry' END AS deal_lost_reason_name,
       CAST(count(DISTINCT deal_id) AS BIGINT) AS deals_count
FROM deal_changes
WHERE changed_field_key = 'lost_reason' AND deal_id IS NOT NULL AND change_time IS NOT NULL
GROUP BY 1, 2, 3
