-- Raw post records in the post schema, arrival time as the clock, one row per input row.
SELECT post_id, ingested_at AS ts, lang, text FROM feed_posts
