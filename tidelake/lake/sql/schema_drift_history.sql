WITH files AS (
    SELECT dataset_path, file_path, written_at,
           lag(file_path) OVER (PARTITION BY dataset_path ORDER BY written_at, file_path) AS before
    FROM lake_files
    WHERE file_columns IS NOT NULL
    QUALIFY before IS NOT NULL),
types AS (
    SELECT file_path AS owner, col_name, arg_min(col_type, position) AS col_type
    FROM @footer_columns
    GROUP BY ALL)
SELECT dataset_path, file_path, written_at, col_name,
       CASE WHEN old_type IS NULL THEN 'added'
            WHEN new_type IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change,
       old_type, new_type
FROM (SELECT files.*, col_name, col_type AS old_type FROM files JOIN types ON owner = before)
FULL JOIN (SELECT files.*, col_name, col_type AS new_type FROM files JOIN types ON owner = file_path)
     USING (dataset_path, file_path, written_at, col_name)
WHERE old_type IS DISTINCT FROM new_type
