SELECT db_name, source_table, start_time::DATE AS landing_date,
       count(DISTINCT row_offset // size) AS page_count, count(*) AS row_count
FROM @increment_rows
WHERE source_table = 'revision'
GROUP BY ALL
