-- Every post version with weekday, weekend flag and its author's profile of that moment.
WITH k AS ({keyed_versions}),
v AS (SELECT *, row_number() OVER (PARTITION BY pk_id, vid ORDER BY stamp DESC, topic) AS rn
      FROM k WHERE created_ts IS NOT NULL),
u AS (SELECT *, strptime(regexp_extract(source_file, '(\d{8}_\d{6})[^/]*$', 1), '%Y%m%d_%H%M%S') AS landed FROM landed_users),
p AS (SELECT *, row_number() OVER (PARTITION BY id, landed ORDER BY source_file,
             public_metrics.followers_count DESC NULLS LAST, public_metrics.tweet_count DESC NULLS LAST,
             username NULLS FIRST, name NULLS FIRST, created_at NULLS FIRST, description NULLS FIRST,
             location NULLS FIRST, verified NULLS FIRST, verified_type NULLS FIRST, protected NULLS FIRST,
             public_metrics.following_count NULLS FIRST, public_metrics.listed_count NULLS FIRST) AS rn
      FROM u)
SELECT v.pk_id, v.vid AS id, v.created_ts AS created_at,
       dayofweek(v.created_ts) + 1 AS day_of_week, CASE WHEN dayofweek(v.created_ts) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       v.author_id, p.public_metrics.followers_count AS followers_count, p.public_metrics.tweet_count AS tweet_count,
       p.verified, p.landed AS profile_stamp
FROM (SELECT * FROM v WHERE rn = 1) v
ASOF LEFT JOIN (SELECT * FROM p WHERE rn = 1) p ON v.author_id = p.id AND v.created_ts >= p.landed
