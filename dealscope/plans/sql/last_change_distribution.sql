-- Rows at each deal's latest change time, counted per field.
SELECT changed_field_key AS last_deal_change_key_field, count(*) AS cnt_deals
FROM (SELECT changed_field_key, rank() OVER (PARTITION BY deal_id ORDER BY change_time DESC) AS place
      FROM deal_changes WHERE deal_id IS NOT NULL AND change_time IS NOT NULL)
WHERE place = 1
GROUP BY changed_field_key
