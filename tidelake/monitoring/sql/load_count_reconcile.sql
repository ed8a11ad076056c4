WITH planned AS (
    SELECT process_id, sum(coalesce(job_records_count, 0))::BIGINT AS expected
    FROM (SELECT * FROM process_statistics
          WHERE source_table = 'page' AND stage IN ('Ingestion-Driver', 'Ingestion-Worker')
          QUALIFY id = min(id) OVER (PARTITION BY process_id, batch_id, batch_offset))
    GROUP BY ALL),
waiting AS (
    SELECT process_id FROM file_status
    WHERE source_table = 'page' AND stage = 'Ingestion-Worker' AND status = 'pending')
SELECT process_id, coalesce(expected, 0) AS planned_rows, coalesce(found, 0) AS lake_rows,
       lake_rows - planned_rows AS difference,
       CASE WHEN expected IS NULL THEN 'unplanned'
            WHEN difference = 0 THEN 'match'
            WHEN difference > 0 THEN 'surplus'
            WHEN process_id IN (SELECT process_id FROM waiting) THEN 'waiting'
            ELSE 'short' END AS verdict
FROM planned
FULL JOIN (SELECT process_id, count(*) AS found FROM lake_page GROUP BY ALL) USING (process_id)
