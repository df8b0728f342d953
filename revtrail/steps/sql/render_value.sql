SELECT identifier, rev,
       CAST(COLUMNS(lambda c: c NOT IN ('identifier', 'rev', 'revtype') AND NOT ends_with(c, '_mod')) AS VARCHAR)
FROM requirement_aud
