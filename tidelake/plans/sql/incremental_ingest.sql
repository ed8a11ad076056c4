SELECT db_name, source_table, row_id, row_offset // size AS page_no, cursor_time, row_text,
       concat_ws('/', 'Structured', db_name, source_table, strftime(start_time, '%Y/%m/%d'))
           AS folder
FROM @increment_rows
