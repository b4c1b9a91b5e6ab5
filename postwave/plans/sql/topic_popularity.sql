-- Dashboard numbers per topic over current English posts.
WITH current_posts AS ({current_posts}),
agg AS (
  SELECT topic, count(*) AS posts,
         coalesce(sum(like_count), 0) AS likes,
         coalesce(sum(retweet_count), 0) AS retweets,
         coalesce(sum(impression_count), 0) AS impressions
  FROM current_posts WHERE lang = 'en' GROUP BY topic
)
SELECT topic, posts, likes, retweets, impressions,
       posts / sum(posts) OVER () AS share,
       row_number() OVER (ORDER BY posts DESC, topic ASC) AS rank
FROM agg
