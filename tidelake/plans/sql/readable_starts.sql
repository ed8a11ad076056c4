-- Every text that is used as a start, with its value as a time and as a number where it is one.
SELECT text,
       CASE WHEN regexp_full_match(
                     text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                 AND text >= '0001'
            THEN try_cast(text AS TIMESTAMP) END AS as_time,
       CASE WHEN regexp_full_match(text, '\d{1,18}') THEN try_cast(text AS BIGINT) END AS as_number
FROM (SELECT column_end AS text FROM table_marker
      UNION SELECT starting_value FROM table_specs
      UNION SELECT starting_value FROM process_statistics
      UNION SELECT CASE WHEN json_valid(rerun_params) THEN rerun_params ->> 'ColumnStart' END
            FROM process_statistics)
