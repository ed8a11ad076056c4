SELECT db_name, rev_id, rev_timestamp, page_id, row_offset
FROM @marked_revisions
WHERE data_size >= 1 AND row_offset >= data_size AND row_offset - data_size < data_size
