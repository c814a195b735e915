-- Each lifecycle of a deal id against the expected patterns.
WITH r AS (
    SELECT DISTINCT deal_id AS d, change_time AS t, changed_field_key AS f, new_value AS v FROM deal_changes
    WHERE deal_id IS NOT NULL AND change_time IS NOT NULL
), g AS (SELECT *, (SELECT count(DISTINCT a.t) FROM r AS a WHERE a.d = r.d AND a.t <= r.t AND a.f = 'add_time') AS n FROM r),
life AS (
    SELECT d, n, min(t) FILTER (f = 'stage_id') AS staged, max(t) FILTER (f = 'user_id') AS owned, max(t) AS last FROM g GROUP BY ALL
)
SELECT d AS deal_id, CAST(n AS INTEGER) AS generation,
       (SELECT count(*) > 1 FROM life AS o WHERE o.d = l.d AND o.n > 0) AS is_reused,
       EXISTS (FROM g WHERE g.d = l.d AND g.n = l.n AND g.t = l.staged AND f = 'stage_id' AND v = '1') AS starts_at_stage_1,
       NOT EXISTS (FROM g AS a JOIN g AS b ON a.d = b.d AND a.n = b.n AND a.t < b.t AND a.f = 'stage_id' AND b.f = 'stage_id'
                   AND CAST(a.v AS BIGINT) > CAST(b.v AS BIGINT) WHERE a.d = l.d AND a.n = l.n) AS moves_forward,
       coalesce(owned <= staged, true) AS owner_before_stages,
       EXISTS (FROM g WHERE g.d = l.d AND g.n = l.n AND g.t = l.last AND f = 'lost_reason') AS ends_lost
FROM life AS l
