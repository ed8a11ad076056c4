WITH held AS (
    SELECT 'lake' AS area, db_name AS place FROM lake_page
    UNION ALL
    SELECT 'landing', file_path FROM landing_records
), keyed AS (
    SELECT 'lake' AS area, db_name AS place, id FROM lake_page
    UNION ALL
    SELECT 'landing', file_path, row_id FROM @sound_records WHERE source_table = 'page'
), erased AS (
    SELECT area, place, count(*) AS erased_rows, count(DISTINCT id) AS erased_ids
    FROM keyed ANTI JOIN wiki_page USING (id)
    GROUP BY ALL
)
SELECT erased.*, held_rows - erased_rows AS kept_rows
FROM erased JOIN (SELECT *, count(*) AS held_rows FROM held GROUP BY ALL) USING (area, place)
