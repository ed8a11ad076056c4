WITH moved AS (
    SELECT db_name, source_table, source_column, size, page_count, column_start, column_end
    FROM @backlog_count
    JOIN @source_settings USING (db_name, source_table)
    WHERE row_count > 0)
SELECT db_name, source_table,
       coalesce(saved.source_column, moved.source_column) AS source_column,
       coalesce(moved.column_start, saved.column_start) AS column_start,
       coalesce(moved.column_end, saved.column_end) AS column_end,
       if(batch_id IS NULL, page_count, jobs_count) AS jobs_count,
       coalesce(size, data_size) AS data_size,
       if(batch_id IS NULL, 'pending', status) AS status,
       if(batch_id IS NULL, 'Ingest-Driver', updated_by) AS updated_by,
       CASE WHEN batch_id IS NULL THEN 'inserted'
            WHEN size IS NULL THEN 'unchanged'
            ELSE 'updated' END AS change
FROM table_marker AS saved
FULL JOIN moved USING (db_name, source_table)
