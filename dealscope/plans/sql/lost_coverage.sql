-- Deals with a lost reason logged, and all other distinct deal ids (NULL counts once).
SELECT count(*) FILTER (deal_id IS NOT NULL AND logged > 0) AS cnt_lost_deals,
       count(*) FILTER (deal_id IS NULL OR logged = 0) AS cnt_non_lost_deals
FROM (SELECT deal_id, count(*) FILTER (changed_field_key = 'lost_reason') AS logged FROM deal_changes GROUP BY deal_id)
