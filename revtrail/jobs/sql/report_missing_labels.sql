SELECT cp_id, cpe_id, count(*) AS change_rows, count(DISTINCT sr_id) AS requirement_count,
       nullif(live.collection_point_label, '') AS live_label
FROM ${combined_report} report JOIN protocol_events live ON live.identifier = report.cpe_id
WHERE sr_id IS NOT NULL AND report.collection_point_label IS NULL
GROUP BY ALL
