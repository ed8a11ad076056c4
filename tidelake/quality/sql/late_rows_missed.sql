WITH dated AS (SELECT *, inserted_at::DATE AS day FROM wiki_revision),
days AS (SELECT db_name, day, max(rev_timestamp) AS highest FROM dated GROUP BY ALL),
markers AS (
    SELECT days.db_name, days.day, max(earlier.highest) AS marker
    FROM days
    LEFT JOIN days AS earlier ON earlier.db_name = days.db_name AND earlier.day < days.day
    GROUP BY ALL)
SELECT rev_id, db_name, if(rev_timestamp IS NULL, 'null_cursor', 'late') AS reason, marker,
       epoch_us(marker) - epoch_us(rev_timestamp) AS behind_micros
FROM dated
JOIN markers USING (db_name, day)
WHERE rev_timestamp IS NULL OR rev_timestamp <= marker
