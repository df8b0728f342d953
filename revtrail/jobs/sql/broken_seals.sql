WITH seals AS (
    SELECT identifier, rev AS sealed_rev, link_no AS sealed_links, digest AS sealed_digest
    FROM ${audit_hash_chain}
    QUALIFY link_no = max(link_no) OVER (PARTITION BY identifier)
), later AS (
    WITH event_aud AS (SELECT * FROM event_aud_later) SELECT * FROM ${audit_hash_chain}
)
SELECT seals.*, count(later.rev) AS later_links, arg_max(digest, link_no) AS later_digest
FROM seals LEFT JOIN later ON later.identifier = seals.identifier AND later.rev <= sealed_rev
WHERE sealed_digest NOT IN (SELECT digest FROM later)
GROUP BY ALL
