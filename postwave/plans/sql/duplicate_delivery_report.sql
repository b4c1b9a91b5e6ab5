-- Landed id texts delivered in more than one row.
WITH d AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM landed_posts) GROUP BY id)
SELECT l.id, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT regexp_extract(source_file, '([^/]+)/(?:data|includes)/[^/]+$', 1)) AS folders,
       count(*) - any_value(d.n) AS exact_repeats,
       min(strptime(regexp_extract(source_file, '(\d{8}_\d{6})[^/]*$', 1), '%Y%m%d_%H%M%S')) AS first_landed,
       max(strptime(regexp_extract(source_file, '(\d{8}_\d{6})[^/]*$', 1), '%Y%m%d_%H%M%S')) AS last_landed,
       max(public_metrics.like_count) - min(public_metrics.like_count) AS like_gain
FROM landed_posts l JOIN d USING (id)
GROUP BY l.id HAVING count(*) > 1
