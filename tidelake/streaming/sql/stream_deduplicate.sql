SELECT DISTINCT source_table, row_id, cursor_time
FROM @sound_records
WHERE cursor_time IS NOT NULL
