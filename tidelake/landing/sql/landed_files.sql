-- One row per landed file, with its path's segments if the path is well formed.
SELECT * EXCLUDE (parts),
       CASE WHEN len(parts) = 9 AND NOT list_contains(parts, '') AND parts[1] = 'Structured'
                 AND parts[9] = parts[3] AND parts[4] <> '0000'
                 AND regexp_full_match(array_to_string(parts[4:6], '/'), '\d{4}/\d\d/\d\d')
            THEN try_cast(array_to_string(parts[4:6], '-') AS DATE) END AS landing_date,
       CASE WHEN landing_date IS NOT NULL THEN parts END AS segments
FROM (SELECT file_path, string_split(file_path, '/') AS parts, count(*) AS record_count,
             sum(strlen(record_text) + 1)::BIGINT AS byte_count, max(landed_at) AS landed_at
      FROM landing_records
      GROUP BY file_path)
