-- The rows that specimen_type_suggestions learns from and predicts for.
SELECT identifier,
       CASE WHEN NOT coalesce(specimen_type_id IN (SELECT identifier FROM coded_values), false) THEN 'missing'
            WHEN identifier % 5 = 0 THEN 'holdout'
            ELSE 'training' END AS row_kind,
       specimen_type_id AS recorded_type_id
FROM requirement_aud
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY rev DESC) = 1 AND revtype IS DISTINCT FROM 2
