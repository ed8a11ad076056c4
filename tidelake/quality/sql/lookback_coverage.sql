SELECT db_name, lookback_hours,
       count(*) FILTER (behind_micros < lookback_hours * 3600000000) AS caught_rows,
       count(*) AS late_rows
FROM (SELECT *, unnest([1, 6, 24, 48, 168, 720]) AS lookback_hours FROM @late_rows_missed)
WHERE reason = 'late'
GROUP BY ALL
