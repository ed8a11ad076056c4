-- A gap can only begin at 0 or where a completed page ends. It runs to the next completed page.
WITH spans AS (
    SELECT process_id, batch_id, batch_offset AS lo, batch_offset + batch_limit AS hi,
           status = 'completed' AS covers
    FROM process_statistics
    WHERE stage IN ('Ingestion-Driver', 'Ingestion-Worker')
      AND batch_offset >= 0 AND batch_limit >= 1),
beginnings AS (
    SELECT process_id, batch_id, 0::BIGINT AS gap_start FROM spans
    UNION SELECT process_id, batch_id, hi FROM spans WHERE covers),
gaps AS (
    SELECT process_id, batch_id, gap_start,
           coalesce(min(lo) FILTER (covers AND hi > gap_start), max(hi)) AS gap_end
    FROM beginnings
    JOIN spans USING (process_id, batch_id)
    GROUP BY ALL)
SELECT gaps.*, bool_or(lo < gap_end AND hi > gap_start) AS planned
FROM gaps
JOIN spans USING (process_id, batch_id)
WHERE gap_start < gap_end
GROUP BY ALL
