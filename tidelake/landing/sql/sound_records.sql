-- The sound records with their key and cursor.
WITH sound AS MATERIALIZED (SELECT * FROM @checked_records WHERE reason IS NULL)
SELECT *, texts[1]::BIGINT AS row_id,
       try_cast(CASE source_table WHEN 'revision' THEN texts[6] ELSE texts[7] END AS TIMESTAMP)
           AS cursor_time
FROM sound
