-- Ten slots per tick for the global board and every catalog language, blank where empty.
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
  SELECT (floor(min(epoch_us(ingested_at)) / 5000000)::BIGINT + 1) * 5000000 AS lo,
         floor((max(epoch_us(ingested_at)) + 60000000) / 5000000)::BIGINT * 5000000 AS hi
  FROM feed_posts
), ticks AS (
  SELECT make_timestamp(unnest(generate_series(lo, hi, 5000000))) AS window_end FROM span
), panels AS (
  SELECT lang AS panel FROM lang_catalog UNION ALL SELECT 'global'
), slots AS (
  SELECT CAST(unnest(range(1, 11)) AS BIGINT) AS slot
), boards AS (
  SELECT window_end, 'global' AS panel, rnk, tag, cnt FROM gb
  UNION ALL SELECT window_end, lang, rnk, tag, cnt FROM lb WHERE lang IS NOT NULL
)
SELECT t.window_end, p.panel, s.slot, b.tag, b.cnt
FROM ticks t CROSS JOIN panels p CROSS JOIN slots s
LEFT JOIN boards b ON b.window_end = t.window_end AND b.panel = p.panel AND b.rnk = s.slot
