-- Edited posts: versions, edit duration and whether text or language changed.
WITH h AS ({post_version_history})
SELECT pk_id, max(topic) FILTER (WHERE is_current) AS topic, count(*) AS versions,
       min(valid_from) AS first_at, max(valid_from) AS last_at,
       CAST(floor((epoch_us(max(valid_from)) - epoch_us(min(valid_from))) / 1e6) AS BIGINT) AS seconds_to_last_edit,
       count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) > 1 AS text_changed,
       count(DISTINCT lang) + max(CASE WHEN lang IS NULL THEN 1 ELSE 0 END) > 1 AS lang_changed
FROM h GROUP BY pk_id HAVING count(*) >= 2
