-- Every version of each post with its validity interval.
WITH k AS ({keyed_versions}),
v AS (SELECT *, row_number() OVER (PARTITION BY pk_id, vid ORDER BY stamp DESC, topic) AS rn
      FROM k WHERE created_ts IS NOT NULL),
h AS (SELECT pk_id, vid AS id, topic, text, lang, public_metrics.like_count AS like_count,
             created_ts AS valid_from,
             lead(created_ts) OVER (PARTITION BY pk_id ORDER BY created_ts, vid) AS valid_to
      FROM v WHERE rn = 1)
SELECT *, valid_to IS NULL AS is_current FROM h
