-- Each known source's settings, from its marker or else from its first spec.
SELECT chosen.*, as_time AS start_time,
       CASE source_table WHEN 'logging' THEN as_number ELSE epoch_us(as_time) END AS start,
       coalesce(source_column = cursor_column AND start IS NOT NULL AND size >= 1, false) AS usable
FROM (SELECT *
      FROM (SELECT db_name, source_table, 'marker' AS start_from, source_column,
                   column_end AS starting_value, data_size AS size, batch_id, NULL AS spec_id
            FROM table_marker
            UNION ALL
            SELECT db_name, table_name, 'spec', column_name, starting_value, batch_size, NULL, spec_id
            FROM table_specs)
      QUALIFY row_number() OVER (PARTITION BY db_name, source_table
                                 ORDER BY spec_id NULLS FIRST) = 1) AS chosen
JOIN @source_cursors USING (source_table)
LEFT JOIN @readable_starts ON text = starting_value
