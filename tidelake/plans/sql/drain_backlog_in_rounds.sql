WITH RECURSIVE backlog AS MATERIALIZED (
    SELECT db_name, start, rev_timestamp, row_offset,
           count(*) OVER (PARTITION BY db_name) AS size,
           count(*) OVER (PARTITION BY db_name ORDER BY rev_timestamp) AS rows_up_to
    FROM @marked_revisions),
steps AS (
    SELECT DISTINCT db_name, 0 AS round_no, start AS marker_before, start AS marker_after,
           0::BIGINT AS row_count, 0::BIGINT AS done
    FROM backlog
    UNION ALL
    SELECT db_name, round_no + 1, marker_after, rev_timestamp, rows_up_to - done, rows_up_to
    FROM steps
    JOIN backlog USING (db_name)
    WHERE done < size AND row_offset + 1 = least(done + (size + 7) // 8, size))
SELECT * EXCLUDE (done) FROM steps WHERE round_no > 0
