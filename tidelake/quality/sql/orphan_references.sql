WITH children AS (
    SELECT *, CASE WHEN page_id IS NULL THEN 'null'
                   WHEN page_id IN (SELECT id FROM lake_page) THEN 'lake'
                   WHEN page_id IN (SELECT id FROM wiki_page) THEN 'source'
                   ELSE 'nowhere' END AS found
    FROM (SELECT 'revision' AS child_table, db_name, page_id FROM wiki_revision
          UNION ALL SELECT 'logging', db_name, page_id FROM wiki_log))
SELECT child_table, db_name, count(*) AS row_count,
       count(*) FILTER (found = 'null') AS null_refs,
       count(*) FILTER (found = 'lake') AS in_lake,
       count(*) FILTER (found = 'source') AS not_loaded,
       count(*) FILTER (found = 'nowhere') AS dangling,
       count(DISTINCT page_id) FILTER (found <> 'lake') AS absent_pages
FROM children
GROUP BY ALL
