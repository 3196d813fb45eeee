-- One row per post id: its earliest delivery, ties by the remaining columns (nulls first).
SELECT post_id, feed, ingested_at, created_at, author_id, lang, text, repost_of,
       count(*) OVER (PARTITION BY post_id) AS deliveries
FROM feed_posts
QUALIFY row_number() OVER (
  PARTITION BY post_id
  ORDER BY ingested_at, created_at NULLS FIRST, feed NULLS FIRST, author_id NULLS FIRST,
           lang NULLS FIRST, text NULLS FIRST, repost_of NULLS FIRST) = 1
