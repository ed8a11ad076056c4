WITH counts AS (
    SELECT source_table, position::INTEGER AS position, count(*) AS field_count,
           count(text) AS present,
           count(*) FILTER (is_boolean) AS booleans,
           count(*) FILTER (is_bigint) AS bigints,
           count(*) FILTER (is_timestamp) AS timestamps
    FROM @record_fields
    WHERE source_table IS NOT NULL
    GROUP BY ALL)
SELECT source_table, position, field_count, field_count - present AS null_count,
       CASE WHEN present = 0 THEN 'string'
            WHEN booleans * 100 >= present * 95 THEN 'boolean'
            WHEN bigints * 100 >= present * 95 THEN 'bigint'
            WHEN timestamps * 100 >= present * 95 THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       present - CASE inferred_type WHEN 'boolean' THEN booleans
                                    WHEN 'bigint' THEN bigints
                                    WHEN 'timestamp' THEN timestamps
                                    ELSE present END AS misfit_count
FROM counts
