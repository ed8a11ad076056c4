SELECT db_name, source_table, start_from, usable,
       CASE WHEN usable THEN coalesce(found, 0) END AS row_count,
       CASE WHEN usable THEN coalesce(pages, 0) END AS page_count,
       column_start, column_end
FROM @source_settings
LEFT JOIN (SELECT db_name, source_table, count(*) AS found,
                  count(DISTINCT row_offset // size) AS pages,
                  arg_min(cursor_text, cursor) AS column_start,
                  arg_max(cursor_text, cursor) AS column_end
           FROM @increment_rows
           GROUP BY ALL) USING (db_name, source_table)
