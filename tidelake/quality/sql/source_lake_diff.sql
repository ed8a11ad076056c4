WITH compared AS (
    SELECT id, coalesce(s.db_name, l.db_name) AS db_name,
           CASE WHEN l.db_name IS NULL THEN 'missing'
                WHEN s.db_name IS NULL THEN 'deleted'
                WHEN s.page_touched IS DISTINCT FROM l.page_touched THEN 'outdated'
                ELSE 'silent' END AS kind,
           s.page_touched AS source_touched, l.page_touched AS lake_touched,
           concat_ws(',',
               if(s.db_name IS DISTINCT FROM l.db_name, 'db_name', NULL),
               if(s.page_namespace IS DISTINCT FROM l.page_namespace, 'page_namespace', NULL),
               if(s.page_title IS DISTINCT FROM l.page_title, 'page_title', NULL),
               if(s.is_redirect IS DISTINCT FROM l.is_redirect, 'is_redirect', NULL),
               if(s.page_len IS DISTINCT FROM l.page_len, 'page_len', NULL),
               if(s.page_touched IS DISTINCT FROM l.page_touched, 'page_touched', NULL),
               if(s.content_model IS DISTINCT FROM l.content_model, 'content_model', NULL)) AS changed
    FROM wiki_page AS s
    FULL JOIN @lake_latest_snapshot AS l USING (id))
SELECT * EXCLUDE (changed), if(kind IN ('outdated', 'silent'), changed, NULL) AS changed_columns
FROM compared
WHERE changed <> ''
