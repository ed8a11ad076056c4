WITH failed AS (
    SELECT *, CASE WHEN json_valid(rerun_params) THEN rerun_params END AS params
    FROM process_statistics
    WHERE stage = 'Ingestion-Worker' AND status = 'failed'),
plans AS (
    SELECT min(id) AS plan_id, params ->> 'BatchID' AS batch_id,
           params ->> 'TableName' AS source_table, params ->> 'ColumnStart' AS text,
           batch_offset, batch_limit
    FROM failed
    WHERE batch_offset >= 0 AND batch_limit >= 0
    GROUP BY 2, 3, 4, 5, 6),
usable AS MATERIALIZED (
    SELECT *
    FROM plans
    JOIN (SELECT batch_id, db_name FROM table_marker) USING (batch_id)
    JOIN @readable_starts USING (text)
    WHERE as_time IS NOT NULL),
ranked AS MATERIALIZED (
    SELECT db_name, source_table, row_id, cursor_time,
           row_number() OVER (PARTITION BY db_name, source_table ORDER BY cursor_time, row_id)
               AS place
    FROM @source_rows
    WHERE cursor_time IS NOT NULL),
firsts AS (SELECT db_name, source_table, cursor_time, min(place) AS origin FROM ranked GROUP BY ALL),
pages AS MATERIALIZED (
    SELECT usable.*, origin::HUGEINT + batch_offset AS first_place
    FROM usable
    ASOF JOIN firsts ON usable.db_name = firsts.db_name
                    AND usable.source_table = firsts.source_table AND as_time < cursor_time)
SELECT plan_id, db_name, source_table, row_id, cursor_time
FROM pages
JOIN ranked USING (db_name, source_table)
WHERE place >= first_place AND place < first_place + batch_limit
