-- Share of each topic's current posts written by verified authors.
WITH current_posts AS ({current_posts}), p AS ({current_author_profiles})
SELECT c.topic, count(*) AS posts, count(*) FILTER (WHERE p.verified) AS verified_posts,
       count(*) FILTER (WHERE p.id IS NULL) AS unknown_posts,
       count(*) FILTER (WHERE p.verified) / count(*) AS share
FROM current_posts c LEFT JOIN p ON p.id = c.author_id GROUP BY c.topic
