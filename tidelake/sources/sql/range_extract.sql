SELECT * FROM wiki_page WHERE id BETWEEN 1 AND 100
