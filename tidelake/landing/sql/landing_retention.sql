WITH entries AS (SELECT * FROM file_status WHERE stage = 'Ingestion-Worker')
SELECT file_path,
       if(file_path IN (SELECT file_path FROM entries), 'converted', 'unlisted') AS reason,
       landed_at, record_count, byte_count
FROM @landed_files
WHERE landed_at < '2024-02-16'
  AND file_path NOT IN (SELECT file_path FROM entries WHERE status <> 'completed')
