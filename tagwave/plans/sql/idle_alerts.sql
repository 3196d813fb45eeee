-- Ticks at which the idle rule would stop each feed's job, over every tick of each feed's global board.
WITH RECURSIVE tokens AS (
  SELECT feed, ingested_at, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS tag FROM feed_posts
), sizes AS (
  SELECT feed, make_timestamp((floor(epoch_us(ingested_at) / 5000000)::BIGINT + i) * 5000000) AS window_end,
         CAST(least(count(DISTINCT tag), 10) AS BIGINT) AS n
  FROM tokens, range(1, 13) r(i) WHERE starts_with(tag, '#') GROUP BY ALL
), spans AS (
  SELECT feed, (floor(min(epoch_us(ingested_at)) / 5000000)::BIGINT + 1) * 5000000 AS lo,
         floor((max(epoch_us(ingested_at)) + 60000000) / 5000000)::BIGINT * 5000000 AS hi
  FROM feed_posts GROUP BY feed
), grid AS (
  SELECT feed, unnest(generate_series(lo, hi, 5000000)) AS t FROM spans
), ticks AS (
  SELECT g.feed, g.t, coalesce(s.n, 0) = 0 AS is_empty, row_number() OVER (PARTITION BY g.feed ORDER BY g.t) AS i
  FROM grid g LEFT JOIN sizes s ON g.feed = s.feed AND make_timestamp(g.t) = s.window_end
), walk AS (
  SELECT feed, CAST(0 AS BIGINT) AS i, 0 AS n, false AS alert FROM spans
  UNION ALL
  SELECT k.feed, k.i, CASE WHEN w.n > 3 THEN 0 WHEN k.is_empty THEN w.n + 1 ELSE w.n END, w.n > 3
  FROM walk w JOIN ticks k ON k.feed = w.feed AND k.i = w.i + 1
)
SELECT k.feed, CAST(row_number() OVER (PARTITION BY k.feed ORDER BY k.t) AS BIGINT) AS alert_no, make_timestamp(k.t) AS window_end
FROM walk w JOIN ticks k ON k.feed = w.feed AND k.i = w.i
WHERE w.alert
