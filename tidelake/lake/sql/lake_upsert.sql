WITH increment AS (
    SELECT page.*
    FROM wiki_page AS page
    LEFT JOIN (SELECT db_name, max(page_touched) AS start FROM lake_page GROUP BY ALL)
         USING (db_name)
    WHERE page_touched IS NOT NULL AND (start IS NULL OR page_touched > start))
SELECT *, if(id IN (SELECT id FROM lake_page), 'updated', 'inserted') AS action
FROM increment
UNION ALL
SELECT * EXCLUDE (process_id), if(id IN (SELECT id FROM wiki_page), 'kept', 'deleted')
FROM @lake_latest_snapshot
WHERE id NOT IN (SELECT id FROM increment)
