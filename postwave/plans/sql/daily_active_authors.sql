-- Distinct authors and posts per topic and UTC day.
WITH current_posts AS ({current_posts}),
a AS (SELECT topic, CAST(created_at AS DATE) AS day, count(DISTINCT author_id) AS authors, count(*) AS posts
      FROM current_posts WHERE created_at IS NOT NULL AND author_id IS NOT NULL GROUP BY ALL)
SELECT *, posts / authors AS posts_per_author FROM a
