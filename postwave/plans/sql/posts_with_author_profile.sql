-- Every current post with its author's current profile.
WITH current_posts AS ({current_posts}), p AS ({current_author_profiles})
SELECT c.pk_id, c.topic, c.author_id, p.username, p.followers_count, p.verified
FROM current_posts c LEFT JOIN p ON p.id = c.author_id
