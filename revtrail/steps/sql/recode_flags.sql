SELECT identifier, rev, title, short_title,
       coalesce(flags[principal_investigator_id], principal_investigator_id::VARCHAR) AS principal_investigator_id,
       irb_identifier, review_board, coalesce(flags[enrollment], enrollment::VARCHAR) AS enrollment,
       start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date,
       coalesce(flags[consent_waived], consent_waived::VARCHAR) AS consent_waived, activity_status, description
FROM (SELECT *, MAP {0::BIGINT: 'False', 1::BIGINT: 'True'} AS flags FROM protocol_aud)
