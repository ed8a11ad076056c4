SELECT db_name, count(*) AS row_count,
       strftime(min(rev_timestamp), '%Y-%m-%d %H:%M:%S.%f') AS column_start,
       strftime(max(rev_timestamp), '%Y-%m-%d %H:%M:%S.%f') AS column_end
FROM wiki_revision
WHERE rev_timestamp > '2024-01-01 00:00:00'
GROUP BY db_name
