WITH entries AS (
    SELECT file_path, count(*) AS listed, count(*) FILTER (status = 'pending') AS pending,
           min(id) AS first_entry_id
    FROM file_status
    WHERE stage = 'Ingestion-Worker'
    GROUP BY ALL)
SELECT file_path,
       CASE WHEN listed IS NULL THEN 'unlisted'
            WHEN pending > 0 AND files.record_count IS NULL THEN 'lost'
            WHEN listed > 1 THEN 'listed_twice' END AS problem,
       coalesce(listed, 0) AS entry_count, coalesce(pending, 0) AS pending_count,
       coalesce(files.record_count, 0) AS record_count, first_entry_id
FROM entries
FULL JOIN @landed_files AS files USING (file_path)
WHERE problem IS NOT NULL
