-- Posts, authors and places per topic and country of the places attached to posts.
WITH pages AS (
  SELECT s.topic, p.body::JSON AS body
  FROM search_pages p JOIN search_topics s USING (folder)
  WHERE json_valid(p.body)
), elements AS (
  SELECT topic, body, unnest(json_extract(body, '$.data[*]')) AS e FROM pages
), posts AS (
  SELECT topic, e ->> '$.author_id' AS author_id, e ->> '$.geo.place_id' AS place_id,
         list_extract(list_filter(json_extract(body, '$.includes.places[*]'), lambda x: (x ->> '$.id') = (e ->> '$.geo.place_id')), 1) ->> '$.country_code' AS country_code,
         coalesce(list_min(list_transform(json_extract_string(e, '$.edit_history_tweet_ids[*]'),
                    lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,19}') THEN try_cast(x AS BIGINT) END)),
                  CASE WHEN regexp_full_match(e ->> '$.id', '[0-9]{1,19}') THEN try_cast(e ->> '$.id' AS BIGINT) END) AS pk_id
  FROM elements
  WHERE (e ->> '$.geo.place_id') IS NOT NULL
    AND NOT coalesce(list_contains(json_extract_string(e, '$.referenced_tweets[*].type'), 'retweeted'), false)
)
SELECT topic, country_code, count(DISTINCT pk_id) AS posts, count(DISTINCT author_id) AS authors, count(DISTINCT place_id) AS places,
       count(DISTINCT pk_id) / (SELECT count(DISTINCT q.pk_id) FROM posts q WHERE q.topic = p.topic AND q.pk_id IS NOT NULL) AS share
FROM posts p
WHERE pk_id IS NOT NULL
GROUP BY topic, country_code
