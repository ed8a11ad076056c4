WITH pages AS (
    SELECT db_name, marker.source_table, start_time::DATE AS day, page.process_id, job_records_count
    FROM process_statistics AS page
    JOIN process_status AS run ON run.id = page.process_id
    JOIN table_marker AS marker USING (batch_id)
    WHERE stage = 'Ingestion-Worker' AND page.status = 'completed')
SELECT (3 - grouping(db_name) - grouping(source_table) - grouping(day))::INTEGER AS level,
       db_name, source_table, day, count(*) AS page_count,
       sum(coalesce(job_records_count, 0))::BIGINT AS row_count,
       count(DISTINCT process_id) AS run_count
FROM pages
GROUP BY ROLLUP (db_name, source_table, day)
HAVING count(*) > 0
