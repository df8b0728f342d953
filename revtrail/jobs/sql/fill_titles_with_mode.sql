SELECT DISTINCT identifier, rev, coalesce(nullif(a.short_title, ''), usual.short_title) AS short_title,
       nullif(a.short_title, '') IS NULL AND usual.short_title IS NOT NULL AS was_filled
FROM protocol_aud a LEFT JOIN ${most_common_value} usual USING (identifier)
