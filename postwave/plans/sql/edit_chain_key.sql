-- Edit-chain key of every distinct landed id.
SELECT id, min(coalesce(
         list_min(list_transform(edit_history_tweet_ids,
           lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,19}') THEN try_cast(x AS BIGINT) END)),
         CASE WHEN regexp_full_match(id, '[0-9]{1,19}') THEN try_cast(id AS BIGINT) END)) AS pk_id
FROM landed_posts GROUP BY id
