-- UTC weekday (Sunday 1) and weekend flag of each current post.
WITH current_posts AS ({current_posts})
SELECT pk_id, created_at, dayofweek(created_at) + 1 AS day_of_week,
       CASE WHEN dayofweek(created_at) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM current_posts
