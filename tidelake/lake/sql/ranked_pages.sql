-- The lake's pages, with `age` 1 for the newest row of each id.
SELECT *,
       row_number() OVER (
           PARTITION BY id
           ORDER BY page_touched DESC, process_id DESC, db_name DESC,
                    page_namespace DESC NULLS LAST, page_title DESC NULLS LAST,
                    is_redirect DESC NULLS LAST, page_len DESC NULLS LAST,
                    content_model DESC NULLS LAST) AS age
FROM lake_page
