SELECT page_no, page_no * 1000 AS batch_offset, count(*) AS job_records_count,
       min(ts) AS column_start, max(ts) AS column_end
FROM (SELECT ts, (row_number() OVER (ORDER BY ts) - 1) // 1000 AS page_no
      FROM events
      WHERE ts > '2024-01-15 00:00:00')
GROUP BY page_no
