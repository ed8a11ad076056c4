SELECT file_path, record_no, len(texts)::INTEGER AS field_count, row_id AS id, texts[2] AS db_name,
       texts[3]::INTEGER AS page_namespace, texts[4] AS page_title, texts[5] = '1' AS is_redirect,
       texts[6]::INTEGER AS page_len, cursor_time AS page_touched, texts[8] AS content_model
FROM @sound_records
WHERE source_table = 'page'
