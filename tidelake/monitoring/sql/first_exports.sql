-- The first manifest entry of each landing path.
SELECT *
FROM file_status
WHERE stage = 'Ingestion-Worker'
QUALIFY id = min(id) OVER (PARTITION BY file_path)
