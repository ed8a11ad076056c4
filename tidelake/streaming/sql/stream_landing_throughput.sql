SELECT if(file_path LIKE 'Structured/%', split_part(file_path, '/', 2), 'unknown') AS db_name,
       window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS record_count,
       sum(strlen(record_text) + 1)::BIGINT AS byte_count,
       count(*) FILTER (record_no = 1) AS files_started
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, landed_at) - to_hours(unnest([0, 6, 12, 18]))
                AS window_start
      FROM landing_records)
GROUP BY ALL
