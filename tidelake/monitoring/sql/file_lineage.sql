WITH lists AS (
    SELECT id, CASE WHEN json_valid(rerun_params) THEN rerun_params::JSON END AS inputs
    FROM process_statistics
    WHERE stage = 'Parquet-Worker'),
consumed AS (
    SELECT DISTINCT id AS load_id, unnest(inputs ->> '$[*].file_path') AS file_path
    FROM lists
    WHERE list_distinct(json_type(inputs, '$[*]')) = ['OBJECT']),
files AS (
    SELECT file_path, arg_min(process_id, id) AS process_id, bool_or(status = 'completed') AS closed
    FROM file_status
    WHERE stage = 'Ingestion-Worker'
    GROUP BY ALL)
SELECT file_path, process_id, count(load_id) AS load_count,
       min(load_id) AS first_load_id, max(load_id) AS last_load_id,
       CASE WHEN load_count > 1 THEN 'loaded_twice'
            WHEN load_count = 1 THEN 'loaded'
            WHEN closed THEN 'untraced'
            ELSE 'waiting' END AS state
FROM files
LEFT JOIN consumed USING (file_path)
GROUP BY file_path, process_id, closed
