-- Occurrences of each hashtag per post language in every 60 s window sliding by 5 s.
WITH tokens AS (
  SELECT post_id, feed, author_id, ingested_at, lang, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS tag FROM feed_posts
)
SELECT make_timestamp((floor(epoch_us(ingested_at) / 5000000)::BIGINT + i) * 5000000) AS window_end,
       lang, tag, count(*) AS cnt
FROM tokens, range(1, 13) r(i) WHERE starts_with(tag, '#') GROUP BY ALL
