-- Current posts by UTC weekday (Sunday 1) and hour per topic.
WITH current_posts AS ({current_posts}),
a AS (SELECT topic, dayofweek(created_at) + 1 AS day_of_week, hour(created_at) AS hour, count(*) AS posts
      FROM current_posts WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT topic, day_of_week, hour, posts, posts / sum(posts) OVER (PARTITION BY topic) AS share FROM a
