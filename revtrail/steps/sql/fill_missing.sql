SELECT DISTINCT identifier, rev, coalesce(nullif(a.short_title, ''), nullif(live.short_title, '')) AS short_title
FROM protocol_aud a LEFT JOIN protocols live USING (identifier)
