SELECT rev_id, page_id, rev_timestamp, page_touched, page_title, page_len
FROM wiki_revision
ASOF LEFT JOIN @page_moments AS page ON page_id = page.id AND rev_timestamp >= page_touched
