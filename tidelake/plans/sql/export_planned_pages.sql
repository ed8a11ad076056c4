WITH plans AS (
    SELECT id, db_name, marker.source_table, as_time AS start, batch_offset, batch_limit,
           coalesce(marker.source_table IN ('revision', 'page') AND as_time IS NOT NULL
                    AND batch_offset >= 0 AND batch_limit >= 0, false) AS usable
    FROM process_statistics AS plan
    LEFT JOIN table_marker AS marker USING (batch_id)
    LEFT JOIN @readable_starts ON text = starting_value
    WHERE stage = 'Ingestion-Driver' AND plan.status = 'pending'),
records AS (
    SELECT id, row_id,
           row_number() OVER (PARTITION BY id ORDER BY cursor_time, row_id) - batch_offset AS place
    FROM plans
    JOIN @source_rows USING (db_name, source_table)
    WHERE usable AND cursor_time > start
    QUALIFY place BETWEEN 1 AND batch_limit)
SELECT id, if(usable, 'completed', 'failed') AS status, if(usable, count(row_id), NULL) AS row_count,
       arg_min(row_id, place) AS first_key, arg_max(row_id, place) AS last_key
FROM plans
LEFT JOIN records USING (id)
GROUP BY id, usable
