-- Time features of every post version with its validity interval.
WITH k AS ({keyed_versions}),
v AS (SELECT *, row_number() OVER (PARTITION BY pk_id, vid ORDER BY stamp DESC, topic) AS rn
      FROM k WHERE created_ts IS NOT NULL)
SELECT pk_id, vid AS id, created_ts AS created_at, dayofweek(created_ts) + 1 AS day_of_week,
       CASE WHEN dayofweek(created_ts) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       created_ts AS valid_from,
       lead(created_ts) OVER (PARTITION BY pk_id ORDER BY created_ts, vid) AS valid_to
FROM v WHERE rn = 1
