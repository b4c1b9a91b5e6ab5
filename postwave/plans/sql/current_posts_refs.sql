-- Current posts with the references of their winning landed row.
WITH k AS ({keyed_versions}),
w AS (SELECT *, row_number() OVER (PARTITION BY pk_id ORDER BY vid DESC, stamp DESC, topic) AS rn FROM k)
SELECT pk_id, topic, author_id, created_ts AS created_at, referenced_tweets,
       try_cast(list_filter(referenced_tweets, lambda r: r.type = 'replied_to')[1].id AS BIGINT) AS reply_ref
FROM w WHERE rn = 1
