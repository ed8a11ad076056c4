WITH batched AS (SELECT *, date_trunc('month', inserted_at) AS batch FROM wiki_revision),
batches AS (SELECT db_name, batch, max(rev_timestamp) AS highest FROM batched GROUP BY ALL),
markers AS (
    SELECT this.db_name, this.batch, greatest(TIMESTAMP '2024-01-01', max(earlier.highest)) AS met
    FROM batches AS this
    LEFT JOIN batches AS earlier ON earlier.db_name = this.db_name AND earlier.batch < this.batch
    GROUP BY this.db_name, this.batch)
SELECT db_name, max(greatest(met, rev_timestamp)) AS marker,
       count(*) FILTER (rev_timestamp > met) AS accepted_rows,
       count(*) FILTER (rev_timestamp <= met) AS late_rows,
       count(*) FILTER (rev_timestamp IS NULL) AS null_rows,
       count(DISTINCT batch) FILTER (rev_timestamp > met) AS advances
FROM batched
JOIN markers USING (db_name, batch)
GROUP BY db_name
