-- The revisions above their database's marker, with their offset and the marker's page size.
SELECT revision.*, as_time AS start, data_size,
       row_number() OVER (PARTITION BY db_name ORDER BY rev_timestamp, rev_id) - 1 AS row_offset
FROM wiki_revision AS revision
JOIN table_marker USING (db_name)
JOIN @readable_starts ON text = column_end
WHERE source_table = 'revision' AND rev_timestamp > as_time
