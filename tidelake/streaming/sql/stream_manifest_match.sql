SELECT file.file_path, landed_at, entry.id AS entry_id, process_id, entry.id IS NOT NULL AS registered
FROM landing_records AS file
LEFT JOIN (SELECT * FROM file_status WHERE stage = 'Ingestion-Worker') AS entry
       ON entry.file_path = file.file_path
      AND end_time BETWEEN landed_at - INTERVAL 10 MINUTE AND landed_at + INTERVAL 10 MINUTE
WHERE record_no = 1
