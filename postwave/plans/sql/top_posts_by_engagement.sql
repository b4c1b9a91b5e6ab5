-- Top ten current posts per topic by engagement.
WITH current_posts AS ({current_posts}),
r AS (SELECT topic, pk_id, id, author_id, text,
             like_count + retweet_count + reply_count + quote_count AS engagement
      FROM current_posts),
k AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY engagement DESC NULLS LAST, pk_id) AS rank FROM r)
SELECT topic, rank, pk_id, id, author_id, engagement, text FROM k WHERE rank <= 10
