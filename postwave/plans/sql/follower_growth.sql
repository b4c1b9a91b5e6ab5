-- Follower change between an author's first and last landed profile.
WITH u AS (
  SELECT id, source_file, public_metrics.followers_count AS f,
         strptime(regexp_extract(source_file, '(\d{8}_\d{6})[^/]*$', 1), '%Y%m%d_%H%M%S') AS stamp FROM landed_users
), o AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY stamp, source_file, f NULLS FIRST) AS a,
            row_number() OVER (PARTITION BY id ORDER BY stamp DESC, source_file DESC, f DESC NULLS LAST) AS z,
            count(DISTINCT stamp) OVER (PARTITION BY id) AS stamps
  FROM u
), e AS (
  SELECT id, max(f) FILTER (WHERE a = 1) AS first_followers, max(f) FILTER (WHERE z = 1) AS last_followers,
         (epoch_us(max(stamp) FILTER (WHERE z = 1)) - epoch_us(max(stamp) FILTER (WHERE a = 1))) / 86400e6 AS days
  FROM o WHERE stamps >= 2 GROUP BY id
)
SELECT id, first_followers, last_followers, last_followers - first_followers AS growth, days,
       (last_followers - first_followers) / days AS growth_per_day
FROM e
