SELECT db_name, source_table, row_offset // size * size AS batch_offset, size AS batch_limit,
       count(*) AS job_records_count, starting_value,
       arg_min(cursor_text, cursor) AS column_start, arg_max(cursor_text, cursor) AS column_end,
       'Ingestion-Driver' AS stage, 'pending' AS status
FROM @increment_rows
GROUP BY ALL
