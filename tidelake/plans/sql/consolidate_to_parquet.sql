SELECT concat_ws('/', 'Structured', path_db, source_table, source_table) AS dataset_path,
       file_path, record_no, row_id, cursor_time,
       (CASE source_table WHEN 'revision' THEN texts[8] ELSE texts[6] END)::INTEGER AS row_len,
       CASE source_table WHEN 'revision' THEN texts[9] ELSE texts[4] END AS row_text
FROM @sound_records
WHERE file_path IN (SELECT file_path FROM @pending_files)
