-- Posts per feed and second, zero-filled from the first to the last second holding a post.
WITH span AS (
  SELECT floor(min(epoch_us(ingested_at)) / 1000000)::BIGINT * 1000000 AS lo,
         floor(max(epoch_us(ingested_at)) / 1000000)::BIGINT * 1000000 AS hi
  FROM feed_posts
), grid AS (
  SELECT f.feed, unnest(generate_series(s.lo, s.hi, 1000000)) AS us FROM (SELECT DISTINCT feed FROM feed_posts) f, span s
), counts AS (
  SELECT feed, floor(epoch_us(ingested_at) / 1000000)::BIGINT * 1000000 AS us, count(*) AS n FROM feed_posts GROUP BY ALL
)
SELECT g.feed, make_timestamp(g.us) AS ts, coalesce(c.n, 0) AS posts
FROM grid g LEFT JOIN counts c ON g.feed = c.feed AND g.us = c.us
