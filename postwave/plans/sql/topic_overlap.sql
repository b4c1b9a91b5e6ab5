-- Edit chains landed under the folders of two topics, with the Jaccard index.
WITH current_posts AS ({current_posts}),
v AS (
  SELECT DISTINCT s.topic,
         coalesce(list_min(list_transform(l.edit_history_tweet_ids,
                    lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,19}') THEN try_cast(x AS BIGINT) END)),
                  try_cast(l.id AS BIGINT)) AS pk_id
  FROM landed_posts l
  JOIN search_topics s ON s.folder = regexp_extract(l.source_file, '([^/]+)/(?:data|includes)/[^/]+$', 1)
  WHERE regexp_full_match(l.id, '[0-9]{1,19}') AND try_cast(l.id AS BIGINT) IS NOT NULL
), n AS (SELECT topic, count(*) AS n FROM v GROUP BY topic)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared,
       count(*) / (any_value(na.n) + any_value(nb.n) - count(*)) AS jaccard
FROM v a JOIN v b ON a.pk_id = b.pk_id AND a.topic < b.topic
JOIN n na ON na.topic = a.topic JOIN n nb ON nb.topic = b.topic
GROUP BY a.topic, b.topic
