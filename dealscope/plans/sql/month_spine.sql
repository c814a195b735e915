-- Every calendar month from the earliest to the latest activity due time or change time.
WITH bounds AS (
    SELECT min(t) AS lo, max(t) AS hi
    FROM (SELECT due_to AS t FROM activity UNION ALL SELECT change_time FROM deal_changes)
)
SELECT CAST(m AS TIMESTAMP) AS dt_month, CAST(year(m) AS INTEGER) AS dt_year,
       CAST(month(m) AS INTEGER) AS dt_month_num, strftime(m, '%Y-%m') AS dt_month_string
FROM bounds, generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS g(m)
