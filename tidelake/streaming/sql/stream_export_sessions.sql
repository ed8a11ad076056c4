WITH entries AS (
    SELECT *, end_time > lag(end_time) OVER (PARTITION BY batch_id ORDER BY end_time)
                         + INTERVAL 10 MINUTE AS after_pause
    FROM file_status
    WHERE stage = 'Ingestion-Worker' AND end_time IS NOT NULL)
SELECT batch_id, min(end_time) AS first_end, max(end_time) AS last_end, count(*) AS entry_count,
       count(DISTINCT process_id) AS run_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY batch_id ORDER BY end_time) AS burst
      FROM entries)
GROUP BY batch_id, burst
