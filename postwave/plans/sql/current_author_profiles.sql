-- The current profile of every author seen in landed includes.
WITH u AS (
  SELECT *, strptime(regexp_extract(source_file, '(\d{8}_\d{6})[^/]*$', 1), '%Y%m%d_%H%M%S') AS stamp FROM landed_users
), w AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY stamp DESC, source_file,
            public_metrics.followers_count DESC NULLS LAST, public_metrics.tweet_count DESC NULLS LAST,
            username NULLS FIRST, name NULLS FIRST, created_at NULLS FIRST, description NULLS FIRST,
            location NULLS FIRST, verified NULLS FIRST, verified_type NULLS FIRST, protected NULLS FIRST,
            public_metrics.following_count NULLS FIRST, public_metrics.listed_count NULLS FIRST) AS rn,
         min(stamp) OVER (PARTITION BY id) AS first_seen, max(stamp) OVER (PARTITION BY id) AS last_seen,
         count(DISTINCT source_file) OVER (PARTITION BY id) AS files
  FROM u
)
SELECT id, username, name, description, location, verified, protected,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
            THEN try_cast(replace(created_at, 'Z', '') AS TIMESTAMP) END AS created_at,
       public_metrics.followers_count AS followers_count, public_metrics.following_count AS following_count,
       public_metrics.tweet_count AS tweet_count, public_metrics.listed_count AS listed_count,
       first_seen, last_seen, files
FROM w WHERE rn = 1
