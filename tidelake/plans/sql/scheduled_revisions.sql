-- Each revision with the scheduled run that first sees it, and its database's marker by then.
-- Whatever an earlier run left out was below a marker already, so it can't have moved one.
WITH seen AS (
    SELECT *, CASE WHEN inserted_at < '2024-02-01' THEN 1
                   WHEN inserted_at < '2024-03-01' THEN 2
                   ELSE 3 END AS run_no
    FROM wiki_revision),
runs AS (SELECT db_name, run_no, max(rev_timestamp) AS highest FROM seen GROUP BY ALL),
markers AS (
    SELECT run.db_name, run.run_no, greatest(TIMESTAMP '2024-01-01', max(earlier.highest)) AS marker
    FROM runs AS run
    LEFT JOIN runs AS earlier ON earlier.db_name = run.db_name AND earlier.run_no < run.run_no
    GROUP BY run.db_name, run.run_no)
SELECT * FROM seen JOIN markers USING (db_name, run_no)
