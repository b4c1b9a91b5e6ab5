-- Size, replies, authors, topics, time range and likes of each conversation.
WITH current_posts AS ({current_posts})
SELECT conversation_id, count(*) AS posts, count(in_reply_to_user_id) AS replies,
       count(DISTINCT author_id) AS authors, count(DISTINCT topic) AS topics,
       min(created_at) AS first_at, max(created_at) AS last_at, sum(like_count) AS likes
FROM current_posts WHERE conversation_id IS NOT NULL GROUP BY ALL
