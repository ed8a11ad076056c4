SELECT dataset_path, col_name,
       string_agg(DISTINCT col_type, '|' ORDER BY col_type) AS col_types,
       count(DISTINCT col_type) > 1 AS has_conflict,
       count(DISTINCT file_path) AS files_with,
       files - count(DISTINCT file_path) AS files_without,
       min(written_at) AS first_seen
FROM @footer_columns
JOIN (SELECT dataset_path, count(file_columns) AS files
      FROM lake_files
      WHERE removed_at IS NULL
      GROUP BY ALL) USING (dataset_path)
WHERE removed_at IS NULL
GROUP BY dataset_path, col_name, files
