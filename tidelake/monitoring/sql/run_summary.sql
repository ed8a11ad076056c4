WITH counted AS (
    SELECT run.id AS process_id, run.status AS saved_status, count(page.id) AS page_count,
           count(*) FILTER (page.status = 'completed') AS completed_pages,
           count(*) FILTER (page.status = 'failed') AS failed_pages,
           coalesce(sum(job_records_count) FILTER (page.status = 'completed'), 0)::BIGINT
               AS exported_rows
    FROM process_status AS run
    LEFT JOIN process_statistics AS page
           ON page.process_id = run.id AND stage IN ('Ingestion-Driver', 'Ingestion-Worker')
    GROUP BY run.id, run.status),
files AS (
    SELECT process_id, count(DISTINCT file_path) AS paths, max(end_time) AS last_end
    FROM file_status
    WHERE stage = 'Ingestion-Worker'
    GROUP BY ALL)
SELECT counted.*, coalesce(paths, 0) AS file_count, last_end,
       CASE WHEN page_count = 0 THEN 'empty'
            WHEN failed_pages > 0 THEN 'failed'
            WHEN completed_pages = page_count THEN 'completed'
            ELSE 'open' END AS outcome,
       page_count > 0 AND (outcome = 'completed') <> (lower(saved_status) = 'completed') AS disagrees
FROM counted
LEFT JOIN files USING (process_id)
