-- Hours where a topic's new current posts spike above the trailing 24-hour mean.
WITH current_posts AS ({current_posts}),
h AS (SELECT topic, date_trunc('hour', created_at) AS hour, count(*) AS posts
      FROM current_posts WHERE created_at IS NOT NULL GROUP BY ALL),
r AS (SELECT topic, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY topic),
g AS (SELECT r.topic, unnest(generate_series(r.lo, r.hi, INTERVAL 1 HOUR)) AS hour FROM r),
z AS (SELECT g.topic, g.hour, coalesce(h.posts, 0) AS posts FROM g LEFT JOIN h USING (topic, hour)),
m AS (SELECT *, avg(posts) OVER (PARTITION BY topic ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS trailing_mean FROM z)
SELECT topic, hour, posts, trailing_mean FROM m
WHERE trailing_mean IS NOT NULL AND posts >= 10 AND posts >= 3 * trailing_mean
