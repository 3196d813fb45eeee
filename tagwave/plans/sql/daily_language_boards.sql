-- Top-10 hashtags per post language and UTC day.
WITH tokens AS (
  SELECT post_id, feed, author_id, ingested_at, lang, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS tag FROM feed_posts
), counts AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, lang, tag, count(*) AS cnt
  FROM tokens WHERE starts_with(tag, '#') GROUP BY ALL
)
SELECT day, lang,
       CAST(row_number() OVER (PARTITION BY day, lang ORDER BY cnt DESC, tag) AS BIGINT) AS rnk,
       tag, cnt
FROM counts QUALIFY rnk <= 10
