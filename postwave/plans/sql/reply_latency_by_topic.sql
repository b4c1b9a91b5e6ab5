-- Seconds from a post to each reply per topic of the reply.
WITH c AS ({current_posts_refs}),
l AS (SELECT r.topic, CAST(floor((epoch_us(r.created_at) - epoch_us(p.created_at)) / 1e6) AS BIGINT) AS s
      FROM c r JOIN c p ON p.pk_id = r.reply_ref
      WHERE r.created_at IS NOT NULL AND p.created_at IS NOT NULL)
SELECT topic, count(*) AS replies, quantile_disc(s, 0.5) AS median_seconds, avg(s) AS mean_seconds, max(s) AS max_seconds
FROM l GROUP BY topic
