-- Each field of each record with valid syntax, and the types that it fits.
SELECT *,
       text IN ('0', '1') AS is_boolean,
       regexp_full_match(text, '-?\d+') AND try_cast(text AS INTEGER) IS NOT NULL AS is_int,
       regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
       regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
           AND text >= '0001' AND try_cast(text AS TIMESTAMP) IS NOT NULL AS is_timestamp
FROM (SELECT file_path, record_no, source_table,
             generate_subscripts(texts, 1) - 1 AS position, unnest(texts) AS text
      FROM @split_records)
