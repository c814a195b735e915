-- Distinct deals changed on each day or the 89 days before it, by comparing every day with every change day.
WITH d AS (
    SELECT DISTINCT deal_id, CAST(change_time AS DATE) AS day FROM deal_changes WHERE deal_id IS NOT NULL AND change_time IS NOT NULL
), s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, count(DISTINCT d.deal_id) AS active_deals
FROM s LEFT JOIN d ON d.day BETWEEN s.day - 89 AND s.day GROUP BY s.day
