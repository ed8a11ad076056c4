SELECT * EXCLUDE (process_id), min(process_id) AS process_id, count(*) AS copies
FROM lake_page
GROUP BY ALL
