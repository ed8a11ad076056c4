SELECT * EXCLUDE (marker)
FROM @scheduled_revisions
WHERE rev_timestamp > marker
