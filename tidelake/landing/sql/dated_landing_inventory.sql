SELECT segments[2] AS db_name, segments[3] AS source_table, landing_date, count(*) AS file_count,
       sum(record_count)::BIGINT AS record_count, sum(byte_count)::BIGINT AS byte_count,
       max(landed_at) AS last_landed
FROM @landed_files
GROUP BY ALL
