SELECT rev_id, rev_timestamp, row_number() OVER (ORDER BY rev_timestamp, rev_id) - 1 AS row_offset,
       row_offset // 1000 AS page_no
FROM wiki_revision
WHERE rev_timestamp > '2024-01-01 00:00:00'
