-- Post language codes that match no catalog code, with volume and time span.
SELECT p.lang, count(*) AS rows, count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM feed_posts p
WHERE p.lang IS NULL OR p.lang NOT IN (SELECT lang FROM lang_catalog)
GROUP BY p.lang
