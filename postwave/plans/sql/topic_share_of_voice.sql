-- Each topic's share of the day's current English posts, and its rank that day.
WITH current_posts AS ({current_posts}),
d AS (SELECT CAST(created_at AS DATE) AS day, topic, count(*) AS posts
      FROM current_posts WHERE lang = 'en' AND created_at IS NOT NULL GROUP BY ALL)
SELECT day, topic, posts, posts / sum(posts) OVER (PARTITION BY day) AS share,
       row_number() OVER (PARTITION BY day ORDER BY posts DESC, topic) AS rank
FROM d
