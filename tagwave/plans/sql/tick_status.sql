-- Every tick of each feed's global board, empty ticks included, with its number of entries.
WITH tokens AS (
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
  SELECT feed, make_timestamp(unnest(generate_series(lo, hi, 5000000))) AS window_end FROM spans
)
SELECT g.feed, g.window_end, coalesce(s.n, 0) AS n_entries, coalesce(s.n, 0) = 0 AS is_empty
FROM grid g LEFT JOIN sizes s ON g.feed = s.feed AND g.window_end = s.window_end
