WITH exports AS (SELECT * FROM @first_exports WHERE end_time > start_time),
instants AS (
    SELECT *, lead(instant) OVER (PARTITION BY process_id ORDER BY instant) AS next
    FROM (SELECT process_id, start_time AS instant FROM exports
          UNION SELECT process_id, end_time FROM exports)),
loads AS (
    SELECT process_id, instant, epoch_us(next) - epoch_us(instant) AS micros, count(*) AS exports,
           count(*) FILTER (start_time <= instant AND instant < end_time) AS active
    FROM instants
    JOIN exports USING (process_id)
    GROUP BY ALL)
SELECT process_id, exports AS export_count, max(active) AS peak,
       first(instant ORDER BY active DESC, instant) AS peak_at,
       sum(if(active > 0, micros, 0)) / 1e6 AS busy_seconds,
       sum(if(active > 5, micros, 0)) / 1e6 AS over_limit_seconds
FROM loads
GROUP BY ALL
