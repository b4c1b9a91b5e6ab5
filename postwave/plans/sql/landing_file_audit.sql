-- Per landed file: rows, ids, bad ids and times, repeats, time range and delay.
WITH r AS (
  SELECT *,
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
              THEN try_cast(replace(created_at, 'Z', '') AS TIMESTAMP) END AS created,
         coalesce(regexp_full_match(id, '[0-9]{1,19}') AND try_cast(id AS BIGINT) IS NOT NULL, false) AS good_id
  FROM landed_posts
), d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM landed_posts) GROUP BY source_file)
SELECT r.source_file,
       regexp_extract(r.source_file, '([^/]+)/(?:data|includes)/[^/]+$', 1) AS folder,
       strptime(regexp_extract(r.source_file, '(\d{8}_\d{6})[^/]*$', 1), '%Y%m%d_%H%M%S') AS stamp,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE NOT good_id) AS bad_ids,
       count(*) FILTER (WHERE created IS NULL) AS bad_created,
       count(*) - any_value(d.n) AS repeats,
       min(created) AS min_created, max(created) AS max_created,
       CAST(floor((epoch_us(stamp) - epoch_us(min(created))) / 1e6) AS BIGINT) AS max_delay_seconds
FROM r JOIN d USING (source_file)
GROUP BY r.source_file
