SELECT log_id, db_name, log_type, start AS start_value, start_from, batch_id
FROM wiki_log
JOIN @source_settings USING (db_name)
WHERE source_table = 'logging' AND log_id > start
