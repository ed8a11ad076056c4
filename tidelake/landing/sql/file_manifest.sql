SELECT file_path, segments[2] AS db_name, segments[3] AS source_table, segments[7] AS batch_id,
       segments[8] AS job_id, record_count AS row_count, landed_at AS end_time,
       'Ingestion-Worker' AS stage, 'pending' AS status,
       EXISTS (SELECT 1 FROM table_marker AS marker
               WHERE marker.db_name = segments[2] AND marker.source_table = segments[3]
                 AND marker.batch_id = segments[7]) AS known_batch
FROM @landed_files
WHERE segments IS NOT NULL
