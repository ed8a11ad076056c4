SELECT * FROM wiki_page SEMI JOIN repair_ranges ON id BETWEEN first_id AND last_id
