-- Sessions of each author's current posts split at gaps over 30 minutes.
WITH current_posts AS ({current_posts}),
p AS (SELECT author_id, created_at, topic, pk_id,
             lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at, pk_id) AS prev
      FROM current_posts WHERE created_at IS NOT NULL AND author_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY author_id ORDER BY created_at, pk_id) AS sid FROM p)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS posts, count(DISTINCT topic) AS topics
FROM s GROUP BY author_id, sid
