WITH flagged AS (SELECT id, id NOT IN (SELECT id FROM lake_page) AS missing FROM wiki_page)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS missing_rows
FROM (SELECT *, row_number() OVER (ORDER BY id)
                - row_number() OVER (PARTITION BY missing ORDER BY id) AS stretch
      FROM flagged)
WHERE missing
GROUP BY stretch
