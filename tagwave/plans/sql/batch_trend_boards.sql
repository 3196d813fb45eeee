-- Global and language boards of every window, as the range recompute writes them.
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
)
SELECT window_end, scope, lang, tag, cnt, rnk FROM sb
