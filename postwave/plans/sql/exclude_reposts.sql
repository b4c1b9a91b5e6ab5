-- Landed rows that are not reposts, every column unchanged.
SELECT * FROM landed_posts
WHERE NOT coalesce(len(list_filter(referenced_tweets, lambda r: r.type = 'retweeted')) > 0, false)
