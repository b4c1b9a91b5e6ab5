-- Landed rows failing validation, with the first failing check.
SELECT source_file, id,
       CASE WHEN NOT coalesce(regexp_full_match(id, '[0-9]{1,19}') AND try_cast(id AS BIGINT) IS NOT NULL, false) THEN 'bad_id'
            WHEN created_at IS NULL OR NOT regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                 OR try_cast(replace(created_at, 'Z', '') AS TIMESTAMP) IS NULL THEN 'bad_created_at'
            WHEN text IS NULL THEN 'no_text' END AS reason
FROM landed_posts
WHERE reason IS NOT NULL
