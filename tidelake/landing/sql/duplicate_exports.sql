SELECT source_table, row_id, cursor_time, count(*) AS copies,
       count(DISTINCT file_path) AS file_count, count(DISTINCT run) AS run_count,
       CASE run_count WHEN 1 THEN 'same_run' WHEN copies THEN 'across_runs' ELSE 'both' END AS cause
FROM @sound_records
JOIN (SELECT file_path, arg_min(process_id, id) AS run
      FROM file_status
      WHERE stage = 'Ingestion-Worker'
      GROUP BY ALL) USING (file_path)
WHERE cursor_time IS NOT NULL
GROUP BY source_table, row_id, cursor_time
HAVING copies > 1
