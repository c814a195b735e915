-- Exact number of distinct deals with an activity.
SELECT CAST(count(DISTINCT deal_id) AS BIGINT) AS count_distinct_deals FROM activity
