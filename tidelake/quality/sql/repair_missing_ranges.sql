SELECT * FROM wiki_page WHERE id NOT IN (SELECT id FROM lake_page)
