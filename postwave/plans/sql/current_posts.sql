-- Current posts: the winning landed row of each edit chain, in the silver columns.
-- Other statements embed it as their current_posts common table expression.
WITH tagged AS (
  SELECT l.*, s.topic,
         CASE WHEN regexp_full_match(l.id, '[0-9]{1,19}') THEN try_cast(l.id AS BIGINT) END AS vid,
         strptime(regexp_extract(l.source_file, '(\d{8}_\d{6})[^/]*$', 1), '%Y%m%d_%H%M%S') AS stamp
  FROM landed_posts l
  JOIN search_topics s
    ON s.folder = regexp_extract(l.source_file, '([^/]+)/(?:data|includes)/[^/]+$', 1)
), keyed AS (
  SELECT *,
         coalesce(list_min(list_transform(edit_history_tweet_ids,
                    lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,19}') THEN try_cast(x AS BIGINT) END)),
                  vid) AS pk_id,
         row_number() OVER (PARTITION BY coalesce(list_min(list_transform(edit_history_tweet_ids,
                    lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,19}') THEN try_cast(x AS BIGINT) END)), vid)
                            ORDER BY vid DESC, stamp DESC NULLS LAST, topic ASC) AS rn
  FROM tagged
  WHERE vid IS NOT NULL
)
SELECT topic, author_id, conversation_id,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
            THEN try_cast(replace(created_at, 'Z', '') AS TIMESTAMP) END AS created_at,
       vid AS id, in_reply_to_user_id, lang, possibly_sensitive,
       public_metrics.impression_count AS impression_count,
       public_metrics.like_count AS like_count,
       public_metrics.quote_count AS quote_count,
       public_metrics.reply_count AS reply_count,
       public_metrics.retweet_count AS retweet_count,
       reply_settings, text, pk_id
FROM keyed
WHERE rn = 1
