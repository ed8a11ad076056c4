WITH timed AS (
    SELECT batch_id,
           if(end_time >= start_time, (epoch_us(end_time) - epoch_us(start_time)) // 1000000, NULL)
               AS seconds
    FROM @first_exports),
sorted AS (
    SELECT batch_id, count(seconds) AS valid_count, count(*) - count(seconds) AS invalid_count,
           list(seconds ORDER BY seconds) FILTER (seconds IS NOT NULL) AS durations
    FROM timed
    GROUP BY ALL)
SELECT batch_id, valid_count, invalid_count,
       durations[(50 * valid_count + 99) // 100] AS p50_seconds,
       durations[(95 * valid_count + 99) // 100] AS p95_seconds,
       durations[(99 * valid_count + 99) // 100] AS p99_seconds,
       list_max(durations) AS max_seconds, list_avg(durations) AS mean_seconds,
       coalesce(len(list_filter(durations, lambda d: d > 2 * p50_seconds)), 0) AS stragglers
FROM sorted
