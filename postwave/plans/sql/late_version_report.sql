-- Versions that landed after a newer version of the same post had landed.
WITH k AS ({keyed_versions}),
f AS (SELECT pk_id, vid, min(stamp) AS first_landed FROM k GROUP BY ALL),
p AS (SELECT a.pk_id, a.vid AS id, a.first_landed, max(b.vid) AS newer_id
      FROM f a JOIN f b ON a.pk_id = b.pk_id AND b.vid > a.vid AND b.first_landed < a.first_landed
      GROUP BY ALL)
SELECT p.pk_id, p.id, p.first_landed, p.newer_id, f.first_landed AS newer_landed
FROM p JOIN f ON f.pk_id = p.pk_id AND f.vid = p.newer_id
