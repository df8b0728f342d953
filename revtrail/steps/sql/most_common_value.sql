SELECT identifier, short_title
FROM protocol_aud
WHERE short_title <> ''
GROUP BY identifier, short_title
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY count(DISTINCT rev) DESC, short_title) = 1
