-- Current posts keyed by topic and edit chain.
WITH k AS ({keyed_versions}),
w AS (SELECT *, row_number() OVER (PARTITION BY topic, pk_id ORDER BY vid DESC, stamp DESC) AS rn FROM k)
SELECT topic, author_id, conversation_id, created_ts AS created_at, vid AS id, in_reply_to_user_id, lang,
       possibly_sensitive, public_metrics.impression_count AS impression_count,
       public_metrics.like_count AS like_count, public_metrics.quote_count AS quote_count,
       public_metrics.reply_count AS reply_count, public_metrics.retweet_count AS retweet_count,
       reply_settings, text, pk_id
FROM w WHERE rn = 1
