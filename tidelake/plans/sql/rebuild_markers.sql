WITH ends AS (
    SELECT db_name, rebuilt_end, as_time AS saved_end, batch_id
    FROM (SELECT db_name, max(page_touched) AS rebuilt_end FROM lake_page GROUP BY ALL)
    FULL JOIN (SELECT * FROM table_marker WHERE source_table = 'page') USING (db_name)
    LEFT JOIN @readable_starts ON text = column_end)
SELECT db_name, rebuilt_end, saved_end,
       CASE WHEN batch_id IS NULL THEN 'no_marker'
            WHEN saved_end IS NULL THEN 'unreadable'
            WHEN rebuilt_end IS NULL THEN 'no_data'
            WHEN saved_end > rebuilt_end THEN 'ahead'
            WHEN saved_end < rebuilt_end THEN 'behind'
            ELSE 'equal' END AS verdict,
       CASE WHEN saved_end IS NOT NULL AND rebuilt_end IS NOT NULL THEN (
           SELECT count(*) FROM wiki_page
           WHERE db_name = ends.db_name
             AND page_touched > least(saved_end, rebuilt_end)
             AND page_touched <= greatest(saved_end, rebuilt_end)) END AS rows_between
FROM ends
