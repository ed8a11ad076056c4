-- Each landed record with the reason why it is damaged; null if it is sound.
WITH layouts(source_table, position, name, type, required) AS (VALUES
    ('revision', 0, 'rev_id', 'bigint', true),
    ('revision', 1, 'db_name', 'string', true),
    ('revision', 2, 'page_id', 'bigint', true),
    ('revision', 3, 'parent_id', 'bigint', false),
    ('revision', 4, 'user_id', 'bigint', false),
    ('revision', 5, 'rev_timestamp', 'timestamp', false),
    ('revision', 6, 'is_minor', 'boolean', false),
    ('revision', 7, 'rev_len', 'int', false),
    ('revision', 8, 'rev_comment', 'string', false),
    ('revision', 9, 'inserted_at', 'timestamp', true),
    ('page', 0, 'id', 'bigint', true),
    ('page', 1, 'db_name', 'string', true),
    ('page', 2, 'page_namespace', 'int', true),
    ('page', 3, 'page_title', 'string', true),
    ('page', 4, 'is_redirect', 'boolean', true),
    ('page', 5, 'page_len', 'int', false),
    ('page', 6, 'page_touched', 'timestamp', false),
    ('page', 7, 'content_model', 'string', false)),
misfits AS (
    SELECT file_path, record_no, arg_min(name, position) AS misfit
    FROM @record_fields
    JOIN layouts USING (source_table, position)
    WHERE CASE WHEN text IS NULL THEN required
               WHEN type = 'boolean' THEN NOT is_boolean
               WHEN type = 'int' THEN NOT is_int
               WHEN type = 'bigint' THEN NOT is_bigint
               WHEN type = 'timestamp' THEN NOT is_timestamp END
    GROUP BY ALL)
SELECT *,
       CASE WHEN coalesce(source_table, '') NOT IN ('revision', 'page') THEN 'unknown_table'
            WHEN texts IS NULL THEN 'syntax'
            WHEN source_table = 'revision' AND len(texts) <> 10 THEN 'field_count'
            WHEN source_table = 'page' AND len(texts) NOT IN (7, 8) THEN 'field_count'
            WHEN misfit IS NOT NULL THEN 'value' END AS reason
FROM @split_records
LEFT JOIN misfits USING (file_path, record_no)
