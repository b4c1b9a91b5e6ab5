-- Every landed row (of a configured folder), flattened into the silver columns.
SELECT s.topic, l.author_id, l.conversation_id,
       CASE WHEN regexp_full_match(l.created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
            THEN try_cast(replace(l.created_at, 'Z', '') AS TIMESTAMP) END AS created_at,
       CASE WHEN regexp_full_match(l.id, '[0-9]{1,19}') THEN try_cast(l.id AS BIGINT) END AS id,
       l.in_reply_to_user_id, l.lang, l.possibly_sensitive,
       l.public_metrics.impression_count AS impression_count, l.public_metrics.like_count AS like_count,
       l.public_metrics.quote_count AS quote_count, l.public_metrics.reply_count AS reply_count,
       l.public_metrics.retweet_count AS retweet_count, l.reply_settings, l.text,
       coalesce(list_min(list_transform(l.edit_history_tweet_ids,
                  lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,19}') THEN try_cast(x AS BIGINT) END)),
                CASE WHEN regexp_full_match(l.id, '[0-9]{1,19}') THEN try_cast(l.id AS BIGINT) END) AS pk_id
FROM landed_posts l
JOIN search_topics s ON s.folder = regexp_extract(l.source_file, '([^/]+)/(?:data|includes)/[^/]+$', 1)
