WITH attempts AS (
    SELECT batch_id, process_id, start_time, count(*) FILTER (page.status = 'failed') AS failures
    FROM process_statistics AS page
    JOIN process_status AS run ON run.id = process_id
    WHERE stage = 'Ingestion-Worker'
    GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER in_order AS turn, lead(start_time) OVER in_order AS next_start
    FROM attempts
    WINDOW in_order AS (PARTITION BY batch_id ORDER BY start_time, process_id))
SELECT batch_id, arg_min(process_id, turn) AS first_process_id, min(start_time) AS first_start,
       max(start_time) AS last_start, count(*) AS attempts, sum(failures)::BIGINT AS failed_pages,
       arg_max_null(next_start, turn) AS recovered_at
FROM (SELECT *, turn - row_number() OVER (PARTITION BY batch_id ORDER BY turn) AS streak
      FROM numbered
      WHERE failures > 0)
GROUP BY batch_id, streak
HAVING count(*) >= 2
