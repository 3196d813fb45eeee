-- Top 10 tags of the 60 s before the instant just after the latest arrival.
WITH t AS (SELECT max(epoch_us(ingested_at)) + 1 AS at_us FROM feed_posts),
tokens AS (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS tag
  FROM feed_posts, t WHERE epoch_us(ingested_at) >= at_us - 60000000 AND epoch_us(ingested_at) < at_us
), counts AS (
  SELECT tag, count(*) AS cnt FROM tokens WHERE starts_with(tag, '#') GROUP BY tag
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, tag) AS BIGINT) AS rnk, tag, cnt FROM counts QUALIFY rnk <= 10
