-- Loss events with the integer reason code and its fixed label (compared as text).
SELECT deal_id, change_time AS deal_change_ts, CAST(trim(new_value) AS INTEGER) AS deal_lost_reason,
       CASE new_value WHEN '1' THEN 'Customer Not Ready' WHEN '2' THEN 'Pricing Issues'
            WHEN '3' THEN 'Unreachable Customer' WHEN '4' THEN 'Product Mismatch'
            WHEN '5' THEN 'Duplicate Entry' END AS deal_lost_reason_name
FROM deal_changes WHERE changed_field_key = 'lost_reason'
