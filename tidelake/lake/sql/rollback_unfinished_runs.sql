WITH judged AS (
    SELECT *, process_id IN (SELECT id FROM process_status WHERE status = 'Completed') AS kept
    FROM lake_page)
SELECT db_name, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS removed_rows,
       count(DISTINCT process_id) FILTER (NOT kept) AS removed_runs,
       count(DISTINCT id) - count(DISTINCT id) FILTER (kept) AS lost_ids,
       min(page_touched) FILTER (NOT kept) - INTERVAL 1 MICROSECOND AS restart_marker
FROM judged
GROUP BY db_name
