SELECT file_path, record_no, record_text, reason, if(reason = 'value', misfit, NULL) AS bad_column
FROM @checked_records
WHERE reason IS NOT NULL
