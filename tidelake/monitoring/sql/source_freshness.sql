SELECT db_name, source_table, source_max, as_time AS marker_end,
       CASE WHEN source_max < as_time THEN 0
            ELSE (epoch_us(source_max) - epoch_us(as_time)) // 1000000 END AS export_lag_seconds,
       coalesce(paths, 0) AS pending_files, oldest_pending
FROM (SELECT db_name, source_table, max(cursor_time) AS source_max
      FROM @source_rows
      WHERE source_table <> 'logging'
      GROUP BY ALL)
LEFT JOIN table_marker USING (db_name, source_table)
LEFT JOIN @readable_starts ON text = column_end
LEFT JOIN (SELECT batch_id, count(DISTINCT file_path) AS paths, min(start_time) AS oldest_pending
           FROM file_status
           WHERE stage = 'Ingestion-Worker' AND status = 'pending'
           GROUP BY ALL) USING (batch_id)
