-- Share of each language among a topic's current posts.
WITH current_posts AS ({current_posts}),
a AS (SELECT topic, lang, count(*) AS posts FROM current_posts GROUP BY ALL)
SELECT topic, lang, posts, posts / sum(posts) OVER (PARTITION BY topic) AS share FROM a
