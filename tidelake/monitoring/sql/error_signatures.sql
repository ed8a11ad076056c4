WITH lowered AS (
    SELECT *, translate(split_part(coalesce(error, ''), chr(10), 1),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line
    FROM process_statistics
    WHERE status = 'failed'),
tidied AS (
    SELECT *, trim(regexp_replace(regexp_replace(line, '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ')
              AS tidy
    FROM lowered)
SELECT if(tidy = '', '(blank)', tidy) AS signature, count(*) AS failures,
       count(DISTINCT process_id) AS run_count, count(DISTINCT batch_id) AS source_count,
       sum(coalesce(job_records_count, 0))::BIGINT AS rows_affected, min(id) AS example_id
FROM tidied
GROUP BY ALL
