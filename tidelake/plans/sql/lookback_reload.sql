SELECT rev_id, db_name, rev_timestamp, run_no, rev_timestamp <= marker AS recovered
FROM @scheduled_revisions
WHERE rev_timestamp > marker - INTERVAL 48 HOUR
