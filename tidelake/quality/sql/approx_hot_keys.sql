SELECT column_name, key_value, count(*) AS row_estimate
FROM wiki_revision UNPIVOT (key_value FOR column_name IN (page_id, user_id))
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM wiki_revision)
