-- The cursor column of each source table.
SELECT *
FROM (VALUES ('revision', 'rev_timestamp'), ('page', 'page_touched'), ('logging', 'log_id'))
     AS cursors(source_table, cursor_column)
