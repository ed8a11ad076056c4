SELECT * FROM wiki_log
