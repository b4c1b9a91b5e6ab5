-- Landed rows with a valid id, tagged with topic, numeric id, edit-chain key and landing stamp.
SELECT l.*, s.topic,
       try_cast(l.id AS BIGINT) AS vid,
       coalesce(list_min(list_transform(l.edit_history_tweet_ids,
                  lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,19}') THEN try_cast(x AS BIGINT) END)),
                try_cast(l.id AS BIGINT)) AS pk_id,
       strptime(regexp_extract(l.source_file, '(\d{8}_\d{6})[^/]*$', 1), '%Y%m%d_%H%M%S') AS stamp,
       CASE WHEN regexp_full_match(l.created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
            THEN try_cast(replace(l.created_at, 'Z', '') AS TIMESTAMP) END AS created_ts
FROM landed_posts l
JOIN search_topics s ON s.folder = regexp_extract(l.source_file, '([^/]+)/(?:data|includes)/[^/]+$', 1)
WHERE regexp_full_match(l.id, '[0-9]{1,19}') AND try_cast(l.id AS BIGINT) IS NOT NULL
