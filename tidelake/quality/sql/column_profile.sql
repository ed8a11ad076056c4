WITH cells AS (
    SELECT *, true AS present
    FROM (SELECT 'source' AS side, COLUMNS(*)::VARCHAR FROM wiki_page
          UNION ALL SELECT 'lake', COLUMNS(* EXCLUDE (process_id))::VARCHAR FROM lake_page)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side))))),
profiled AS (
    SELECT unnest(['source', 'lake']) AS side, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE wiki_page))
SELECT side, column_name, count(present) AS row_count, count(present) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (value = ''), NULL) AS empty_count,
       if(is_text, max(length(value)), NULL) AS max_length,
       if(is_text, count(*) FILTER (regexp_matches(value, '[,"\\\r\n]')), NULL) AS risky_count
FROM profiled
LEFT JOIN cells USING (side, column_name)
GROUP BY side, column_name, is_text
