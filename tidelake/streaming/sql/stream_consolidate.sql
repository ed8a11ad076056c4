SELECT file_path, record_no, row_id AS rev_id, texts[2] AS db_name, texts[3]::BIGINT AS page_id,
       texts[4]::BIGINT AS parent_id, texts[5]::BIGINT AS user_id, cursor_time AS rev_timestamp,
       texts[7] = '1' AS is_minor, texts[8]::INTEGER AS rev_len, texts[9] AS rev_comment,
       texts[10]::TIMESTAMP AS inserted_at
FROM @sound_records
WHERE source_table = 'revision'
