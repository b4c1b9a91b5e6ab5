-- Interactions per impression for each topic and language.
WITH current_posts AS ({current_posts}),
a AS (SELECT topic, lang, count(*) AS posts,
             coalesce(sum(like_count), 0) + coalesce(sum(retweet_count), 0)
               + coalesce(sum(reply_count), 0) + coalesce(sum(quote_count), 0) AS interactions,
             coalesce(sum(impression_count), 0) AS impressions
      FROM current_posts GROUP BY ALL)
SELECT *, CASE WHEN impressions <> 0 THEN interactions / impressions END AS rate FROM a
