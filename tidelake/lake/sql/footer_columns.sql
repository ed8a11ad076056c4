-- One row per file and named, typed column in its footer.
SELECT * EXCLUDE (element), lower(element.col_name) AS col_name, element.col_type
FROM (SELECT dataset_path, file_path, written_at, removed_at,
             generate_subscripts(file_columns, 1) AS position, unnest(file_columns) AS element
      FROM lake_files)
WHERE element.col_name IS NOT NULL AND element.col_type IS NOT NULL
