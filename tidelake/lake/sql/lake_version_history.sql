WITH compared AS (
    SELECT *, row_number() OVER in_order = 1 AS is_first,
           concat_ws(',',
               if(page_namespace IS DISTINCT FROM lag(page_namespace) OVER in_order,
                  'page_namespace', NULL),
               if(page_title IS DISTINCT FROM lag(page_title) OVER in_order, 'page_title', NULL),
               if(is_redirect IS DISTINCT FROM lag(is_redirect) OVER in_order, 'is_redirect', NULL),
               if(page_len IS DISTINCT FROM lag(page_len) OVER in_order, 'page_len', NULL),
               if(content_model IS DISTINCT FROM lag(content_model) OVER in_order,
                  'content_model', NULL)) AS changed
    FROM @page_moments
    WINDOW in_order AS (PARTITION BY id ORDER BY page_touched))
SELECT id, row_number() OVER by_time AS version_no,
       page_namespace, page_title, is_redirect, page_len, content_model,
       page_touched AS valid_from, lead(page_touched) OVER by_time AS valid_to,
       if(is_first, '', changed) AS changed_columns
FROM compared
WHERE is_first OR changed <> ''
WINDOW by_time AS (PARTITION BY id ORDER BY page_touched)
