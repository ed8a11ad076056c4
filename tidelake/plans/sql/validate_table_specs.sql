WITH specs AS (
    SELECT spec.*, cursor_column,
           CASE table_name WHEN 'logging' THEN as_number ELSE epoch_us(as_time) END AS start,
           spec_id > min(spec_id) OVER (PARTITION BY db_name, table_name) AS repeated
    FROM table_specs AS spec
    LEFT JOIN @source_cursors ON source_table = table_name
    LEFT JOIN @readable_starts ON text = starting_value),
counts AS (
    SELECT spec_id,
           count(*) FILTER (cursor > start) AS above,
           count(*) FILTER (cursor <= start) AS not_above,
           count(*) FILTER (cursor IS NULL) AS without_cursor
    FROM specs
    JOIN @source_rows AS source ON source.db_name = specs.db_name AND source_table = table_name
    GROUP BY spec_id)
SELECT spec_id,
       CASE WHEN cursor_column IS NULL THEN 'unknown_table'
            WHEN repeated THEN 'repeated'
            WHEN column_name IS DISTINCT FROM cursor_column THEN 'wrong_column'
            WHEN coalesce(batch_size, 0) < 1 THEN 'bad_size'
            WHEN start IS NULL THEN 'bad_start'
            WHEN above IS NULL THEN 'empty_source'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', above, NULL) AS rows_above,
       if(verdict = 'ok', not_above, NULL) AS rows_not_above,
       if(verdict = 'ok', without_cursor, NULL) AS null_cursor_rows
FROM specs
LEFT JOIN counts USING (spec_id)
