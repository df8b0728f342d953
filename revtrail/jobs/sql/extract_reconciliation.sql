WITH cells AS (
    SELECT DISTINCT * FROM (
        SELECT false AS is_later, identifier, rev, COLUMNS(* EXCLUDE (identifier, rev))::VARCHAR FROM event_aud
        UNION ALL
        SELECT true, identifier, rev, COLUMNS(* EXCLUDE (identifier, rev))::VARCHAR FROM event_aud_later
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_later, identifier, rev))))
), unmatched AS (
    SELECT identifier, rev, bool_or(is_later) AS is_later FROM cells GROUP BY ALL HAVING count(DISTINCT is_later) = 1
)
SELECT identifier, rev, 'altered' AS difference, column_name, a.cell AS earlier_value, b.cell AS later_value
FROM cells a JOIN cells b USING (identifier, rev, column_name)
WHERE b.is_later AND NOT a.is_later AND a.cell IS DISTINCT FROM b.cell
UNION ALL
SELECT identifier, rev,
       CASE WHEN NOT is_later THEN 'removed'
            WHEN EXISTS (FROM event_aud e WHERE e.identifier = u.identifier AND e.rev > u.rev) THEN 'inserted'
            ELSE 'appended' END,
       NULL, NULL, NULL
FROM unmatched u
