-- Deals with at least one stage change, and all other distinct deal ids (NULL counts once).
SELECT count(*) FILTER (deal_id IS NOT NULL AND logged > 0) AS cnt_deals_with_stages,
       count(*) FILTER (deal_id IS NULL OR logged = 0) AS cnt_orphan_deals
FROM (SELECT deal_id, count(*) FILTER (changed_field_key = 'stage_id') AS logged FROM deal_changes GROUP BY deal_id)
