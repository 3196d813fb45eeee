-- Hashtag occurrences and distinct posts per UTC hour and post language.
WITH tokens AS (
  SELECT post_id, feed, author_id, ingested_at, lang, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS tag FROM feed_posts
)
SELECT make_timestamp(floor(epoch_us(ingested_at) / 3600000000)::BIGINT * 3600000000) AS hour_start,
       lang, tag, count(*) AS cnt, count(DISTINCT post_id) AS posts
FROM tokens WHERE starts_with(tag, '#') GROUP BY ALL
