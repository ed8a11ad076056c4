-- Walks each batch and initial stage through the batch-wide changes, one change at a time.
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY requested_at, change_id) AS turn FROM status_changes),
batch_changes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY turn) AS step
    FROM changes
    WHERE change_kind IN ('batch', 'batch_stage')),
walk AS (
    SELECT DISTINCT batch_id, stage, stage AS now, 0::BIGINT AS step, NULL::BIGINT AS matched
    FROM file_status
    UNION ALL
    SELECT walk.batch_id, stage,
           if(change_kind = 'batch' OR stage_condition = now, new_stage, now), next.step,
           if(change_kind = 'batch' OR stage_condition = now, turn, matched)
    FROM walk
    JOIN batch_changes AS next ON next.batch_id = walk.batch_id AND next.step = walk.step + 1),
walked AS (
    SELECT * FROM walk QUALIFY step = max(step) OVER (PARTITION BY batch_id, stage)),
by_id AS (
    SELECT file_id AS id, max(turn) AS own FROM changes WHERE change_kind = 'id' GROUP BY ALL)
SELECT id, entry.batch_id, now AS stage, coalesce(new_status, status) AS status,
       coalesce(new_stage, updated_by) AS updated_by, change_id AS last_change_id
FROM file_status AS entry
JOIN walked USING (batch_id, stage)
LEFT JOIN by_id USING (id)
LEFT JOIN changes ON turn = greatest(own, matched)
