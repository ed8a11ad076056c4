-- Each landed record with its unquoted field `texts`; null if its syntax is wrong.
SELECT *, string_split(file_path, '/')[2] AS path_db, string_split(file_path, '/')[3] AS source_table,
       CASE WHEN regexp_full_match(record_text || ',', '(("([^"\\]|\\["\\])*"|[^,"]*),)+')
            THEN list_transform(
                regexp_extract_all(record_text || ',', '("(?:[^"\\]|\\["\\])*"|[^,"]*),', 1),
                lambda field: CASE WHEN field LIKE '"%'
                                   THEN regexp_replace(field[2:-2], '\\(.)', '\1', 'g')
                                   ELSE nullif(field, '\N') END)
       END AS texts
FROM landing_records
