-- Current posts and engagement sums per topic and UTC day.
WITH current_posts AS ({current_posts})
SELECT topic, CAST(created_at AS DATE) AS day, count(*) AS posts,
       coalesce(sum(like_count), 0) AS likes, coalesce(sum(retweet_count), 0) AS retweets,
       coalesce(sum(reply_count), 0) AS replies, coalesce(sum(quote_count), 0) AS quotes,
       coalesce(sum(impression_count), 0) AS impressions
FROM current_posts WHERE created_at IS NOT NULL GROUP BY ALL
