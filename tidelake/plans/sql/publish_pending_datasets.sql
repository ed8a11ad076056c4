WITH targets AS (
    SELECT file_path AS dataset_path, count(*) AS entry_count
    FROM file_status
    WHERE stage = 'Parquet-Worker' AND status = 'pending'
    GROUP BY ALL),
counted AS (
    SELECT dataset_path, entry_count,
           (SELECT count(*) FROM lake_files
            WHERE dataset_path = targets.dataset_path
              AND removed_at IS NULL AND file_columns IS NOT NULL) AS file_count,
           count(col_name) AS column_count,
           count(*) FILTER (has_conflict) AS conflict_count
    FROM targets
    LEFT JOIN @catalog_schema_merge USING (dataset_path)
    GROUP BY dataset_path, entry_count)
SELECT *,
       CASE WHEN file_count = 0 THEN 'drop'
            WHEN conflict_count > 0 THEN 'reject'
            ELSE 'publish' END AS action,
       if(conflict_count > 0, 'failed', 'completed') AS new_status
FROM counted
