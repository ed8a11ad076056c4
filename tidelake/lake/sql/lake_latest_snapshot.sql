SELECT * EXCLUDE (age) FROM @ranked_pages WHERE age = 1
