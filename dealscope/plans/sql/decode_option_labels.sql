-- Logged values of fields with an option list, decoded with the first matching option's label.
WITH f AS (SELECT id, field_key, field_value_options AS o FROM deal_fields WHERE field_value_options IS NOT NULL),
opts AS (
    SELECT f.field_key, f.id AS fid, i AS pos,
           json_extract_string(f.o, '$[' || i || '].id') AS oid,
           json_extract_string(f.o, '$[' || i || '].label') AS label
    FROM f, range(CAST(CASE WHEN json_valid(f.o) THEN json_array_length(f.o) ELSE 0 END AS BIGINT)) AS r(i)
), first_opt AS (
    SELECT field_key, oid, label FROM (
        SELECT *, row_number() OVER (PARTITION BY field_key, oid ORDER BY fid, pos) AS rn FROM opts WHERE oid IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.deal_id, c.change_time, c.changed_field_key, c.new_value, fo.label AS value_label
FROM deal_changes c
LEFT JOIN first_opt fo ON fo.field_key = c.changed_field_key AND fo.oid = c.new_value
WHERE c.changed_field_key IN (SELECT field_key FROM f)
