SELECT *
FROM @lake_latest_snapshot
JOIN (SELECT id, count(*) AS seen_rows FROM lake_page GROUP BY id) USING (id)
