-- The rows above each usable source's start, with their offset and the source's settings.
SELECT *,
       row_number() OVER (PARTITION BY db_name, source_table ORDER BY cursor, row_id) - 1
           AS row_offset
FROM @source_rows
JOIN @source_settings USING (db_name, source_table)
WHERE usable AND cursor > start
