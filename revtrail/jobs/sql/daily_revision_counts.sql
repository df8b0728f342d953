-- The observed columns of revision_volume_forecast.
SELECT save_date, count(rev) AS actual_count
FROM (SELECT DATE '2024-11-01' + range::INTEGER AS save_date FROM range(56))
LEFT JOIN revisions ON revtstmp::DATE = save_date
GROUP BY save_date
