WITH files AS (
    SELECT batch_id, file_path, max(id) AS last_id, arg_max(process_id, id) AS process_id,
           (SELECT count(*) FROM landing_records WHERE file_path = entry.file_path) AS records
    FROM @pending_files AS entry
    GROUP BY batch_id, file_path)
SELECT batch_id, db_name, source_table, arg_max(files.process_id, last_id) AS process_id,
       count(*) AS file_count, count(*) FILTER (records = 0) AS empty_files,
       sum(records)::BIGINT AS job_records_count, list(file_path ORDER BY file_path) AS file_paths
FROM files
JOIN table_marker USING (batch_id)
GROUP BY ALL
