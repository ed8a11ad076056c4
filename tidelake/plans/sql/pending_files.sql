SELECT id, source_type, data_source, process_id, file_path, source_table, batch_id, job_id, status
FROM file_status
WHERE stage = 'Ingestion-Worker' AND status = 'pending'
  AND batch_id IN (SELECT batch_id FROM table_marker)
