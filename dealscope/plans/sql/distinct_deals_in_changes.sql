-- Exact number of distinct deals in the change log.
SELECT CAST(count(DISTINCT deal_id) AS BIGINT) AS count_distinct_deals FROM deal_changes
