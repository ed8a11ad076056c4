WITH completed AS (SELECT id AS process_id FROM process_status WHERE status = 'Completed'),
kept AS (SELECT * EXCLUDE (process_id) FROM lake_page SEMI JOIN completed USING (process_id)),
removed AS (SELECT * EXCLUDE (process_id) FROM lake_page ANTI JOIN completed USING (process_id)),
saved AS (
    SELECT db_name, as_time AS saved_end
    FROM table_marker JOIN @readable_starts ON text = column_end
    WHERE source_table = 'page'),
restarts AS (
    SELECT db_name, least(min(page_touched) - INTERVAL 1 MICROSECOND, min(saved_end)) AS restart
    FROM removed LEFT JOIN saved USING (db_name) GROUP BY db_name),
exported AS (
    SELECT wiki_page.* FROM wiki_page JOIN restarts USING (db_name) WHERE page_touched > restart),
stored AS (
    SELECT *, 'kept' AS origin FROM kept
    UNION ALL SELECT *, 'returned' FROM ((FROM exported INTERSECT FROM removed) EXCEPT FROM kept)
    UNION ALL SELECT *, 'new' FROM (FROM exported EXCEPT FROM removed EXCEPT FROM kept))
SELECT stored.*, coalesce(highest, restart, saved_end) AS marker_end
FROM stored
LEFT JOIN (SELECT db_name, max(page_touched) AS highest FROM exported GROUP BY ALL) USING (db_name)
LEFT JOIN restarts USING (db_name)
LEFT JOIN saved USING (db_name)
