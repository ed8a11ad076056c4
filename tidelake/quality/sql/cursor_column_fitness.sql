WITH candidates AS (
    SELECT db_name, inserted_at,
           unnest(['rev_id', 'rev_timestamp', 'inserted_at']) AS candidate,
           unnest([rev_id, epoch_us(rev_timestamp), epoch_us(inserted_at)]) AS value
    FROM wiki_revision),
moments AS (
    SELECT db_name, candidate, inserted_at,
           max(max(value)) OVER (PARTITION BY db_name, candidate ORDER BY inserted_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
    FROM candidates
    GROUP BY db_name, candidate, inserted_at),
compared AS (
    SELECT *, count(value) OVER (PARTITION BY db_name, candidate, value) AS sharing
    FROM candidates
    JOIN moments USING (db_name, candidate, inserted_at))
SELECT db_name, candidate, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values, count(*) FILTER (sharing > 1) AS tied_rows,
       max(sharing) AS largest_tie, count(*) FILTER (value < highest) AS disordered_rows
FROM compared
GROUP BY ALL
