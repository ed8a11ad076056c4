-- The newest row of each id and page_touched.
SELECT * FROM @ranked_pages QUALIFY age = min(age) OVER (PARTITION BY id, page_touched)
