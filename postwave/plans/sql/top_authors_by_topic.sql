-- Top ten authors per topic by current posts, then likes.
WITH current_posts AS ({current_posts}),
a AS (SELECT topic, author_id, count(*) AS posts, sum(like_count) AS likes
      FROM current_posts WHERE author_id IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY posts DESC, likes DESC NULLS LAST, author_id) AS rank FROM a)
SELECT topic, rank, author_id, posts, likes FROM k WHERE rank <= 10
