WITH edits AS (
    SELECT identifier, rev, column_name, old_value, new_value,
           regexp_extract_all(lower(nfc_normalize(coalesce(old_value, ''))), '[^ \t\r\n]+') AS old_words,
           regexp_extract_all(lower(nfc_normalize(coalesce(new_value, ''))), '[^ \t\r\n]+') AS new_words
    FROM ${field_changes}
    WHERE entity_type = 'protocol' AND column_name IN ('title', 'description')
), words AS (
    SELECT identifier, rev, column_name, unnest(new_words) AS word, 1 AS gain FROM edits
    UNION ALL
    SELECT identifier, rev, column_name, unnest(old_words), -1 FROM edits
), gains AS (
    SELECT identifier, rev, column_name, sum(gain) AS gain FROM words GROUP BY identifier, rev, column_name, word
), totals AS (
    SELECT identifier, rev, column_name, sum(greatest(gain, 0)) AS added, sum(greatest(-gain, 0)) AS removed
    FROM gains
    GROUP BY identifier, rev, column_name
)
SELECT identifier, rev, column_name,
       CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared'
            WHEN old_words = new_words THEN 'cosmetic' ELSE 'reworded' END AS edit_kind,
       coalesce(added, 0)::BIGINT AS words_added, coalesce(removed, 0)::BIGINT AS words_removed
FROM edits LEFT JOIN totals USING (identifier, rev, column_name)
