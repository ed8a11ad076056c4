-- The rows of all three source tables. `cursor` is a number for all of them.
SELECT db_name, source_table, row_id, cursor_time, row_text,
       CASE source_table WHEN 'logging' THEN row_id ELSE epoch_us(cursor_time) END AS cursor,
       CASE source_table WHEN 'logging' THEN row_id::VARCHAR
            ELSE strftime(cursor_time, '%Y-%m-%d %H:%M:%S.%f') END AS cursor_text
FROM (SELECT db_name, 'revision' AS source_table, rev_id AS row_id,
             rev_timestamp AS cursor_time, rev_comment AS row_text FROM wiki_revision
      UNION ALL SELECT db_name, 'page', id, page_touched, page_title FROM wiki_page
      UNION ALL SELECT db_name, 'logging', log_id, NULL, log_type FROM wiki_log)
