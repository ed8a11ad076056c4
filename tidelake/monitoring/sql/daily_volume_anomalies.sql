WITH counts AS (
    SELECT db_name, inserted_at::DATE AS day, count(*) AS n FROM wiki_revision GROUP BY ALL),
calendar AS (
    SELECT db_name, unnest(generate_series((SELECT min(day) + 21 FROM counts),
                                           (SELECT max(day) FROM counts),
                                           INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT db_name FROM counts)),
looked_up AS (
    SELECT c.db_name, c.day, back, coalesce(n, 0) AS n
    FROM (SELECT *, unnest([0, 7, 14, 21]) AS back FROM calendar) AS c
    LEFT JOIN counts ON counts.db_name = c.db_name AND counts.day = c.day - back)
SELECT db_name, day, max(n) FILTER (back = 0) AS row_count,
       quantile_disc(n, 0.5) FILTER (back > 0) AS baseline,
       CASE WHEN row_count = 0 AND baseline > 0 THEN 'silent'
            WHEN row_count * 2 < baseline THEN 'low'
            WHEN row_count > baseline * 2 THEN 'high'
            ELSE 'normal' END AS verdict
FROM looked_up
GROUP BY db_name, day
