WITH marked AS (
    SELECT *, db_name < 'p' AS switched, inserted_at < '2024-03-01' AS early,
           greatest(max(rev_timestamp) FILTER (early) OVER own, TIMESTAMP '2024-01-01') AS old_end,
           coalesce(max(inserted_at) FILTER (early) OVER own, TIMESTAMP '2024-01-01') AS new_end
    FROM wiki_revision
    WINDOW own AS (PARTITION BY db_name))
SELECT rev_id, db_name, rev_timestamp, inserted_at,
       CASE WHEN early AND rev_timestamp > '2024-01-01' THEN 'run_1'
            WHEN early AND switched THEN 'switch'
            WHEN if(switched, inserted_at > new_end, rev_timestamp > old_end) THEN 'run_2'
       END AS loaded_by,
       if(switched, 'inserted_at', 'rev_timestamp') AS source_column
FROM marked
WHERE loaded_by IS NOT NULL
