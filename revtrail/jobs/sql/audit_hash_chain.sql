WITH RECURSIVE texts AS (
    SELECT identifier, rev, list_value(UNPACK(CAST(COLUMNS(*) AS VARCHAR))) AS parts
    FROM (SELECT DISTINCT * FROM event_aud)
), links AS (
    SELECT identifier, rev, row_number() OVER (PARTITION BY identifier ORDER BY rev) AS link_no,
           array_to_string(list_transform(parts, lambda part: coalesce(strlen(part) || ':' || part, '-')), '|')
               AS encoded
    FROM texts
), chain AS (
    SELECT identifier, rev, link_no, sha256('|' || encoded) AS digest FROM links WHERE link_no = 1
    UNION ALL
    SELECT links.identifier, links.rev, links.link_no, sha256(digest || '|' || encoded)
    FROM chain JOIN links ON links.identifier = chain.identifier AND links.link_no = chain.link_no + 1
)
SELECT * FROM chain
