-- Each language's most recent board held at every tick from the first to the last language board.
WITH tokens AS (
  SELECT feed, ingested_at, lang, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS tag FROM feed_posts
), lc AS (
  SELECT make_timestamp((floor(epoch_us(ingested_at) / 5000000)::BIGINT + i) * 5000000) AS window_end,
         lang, tag, count(*) AS cnt
  FROM tokens, range(1, 13) r(i) WHERE starts_with(tag, '#') GROUP BY ALL
), gc AS (
  SELECT window_end, tag, CAST(sum(cnt) AS BIGINT) AS cnt FROM lc GROUP BY ALL
), lb AS (
  SELECT window_end, lang, CAST(row_number() OVER (PARTITION BY window_end, lang ORDER BY cnt DESC, tag) AS BIGINT) AS rnk, tag, cnt
  FROM lc QUALIFY rnk <= 10
), gb AS (
  SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag) AS BIGINT) AS rnk, tag, cnt
  FROM gc QUALIFY rnk <= 10
), sb AS (
  SELECT window_end, 'global' AS scope, CAST(NULL AS VARCHAR) AS lang, rnk, tag, cnt FROM gb
  UNION ALL
  SELECT window_end, 'lang' AS scope, lang, rnk, tag, cnt FROM lb
), span AS (
  SELECT min(epoch_us(window_end)) AS lo, max(epoch_us(window_end)) AS hi FROM lb
), cover AS (
  SELECT lang, window_end AS as_of, lead(window_end) OVER (PARTITION BY lang ORDER BY window_end) AS nxt
  FROM (SELECT DISTINCT lang, window_end FROM lb)
), ticks AS (
  SELECT make_timestamp(unnest(generate_series(lo, hi, 5000000))) AS t FROM span
)
SELECT t.t AS window_end, c.lang, lb.rnk, c.as_of, lb.tag, lb.cnt
FROM cover c JOIN ticks t ON t.t >= c.as_of AND (c.nxt IS NULL OR t.t < c.nxt)
JOIN lb ON lb.lang IS NOT DISTINCT FROM c.lang AND lb.window_end = c.as_of
