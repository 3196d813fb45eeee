-- The table page at the last tick holding any post: ten slots for the global board and each shown catalog language.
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
), tick AS (
  SELECT floor((max(epoch_us(ingested_at)) + 60000000) / 5000000)::BIGINT * 5000000 AS t FROM feed_posts
), shown AS (
  SELECT lang, name FROM lang_catalog WHERE lang NOT IN (SELECT lang FROM lang_lists WHERE list_name = 'excluded')
), newest AS (
  SELECT lang, max(window_end) AS as_of FROM lb, tick WHERE epoch_us(window_end) <= tick.t GROUP BY lang
), panels AS (
  SELECT 'global' AS panel, CAST(NULL AS VARCHAR) AS name UNION ALL SELECT lang, name FROM shown
), slots AS (
  SELECT CAST(unnest(range(1, 11)) AS BIGINT) AS slot
), entries AS (
  SELECT 'global' AS panel, rnk, tag, cnt FROM gb, tick WHERE epoch_us(window_end) = tick.t
  UNION ALL
  SELECT lb.lang, lb.rnk, lb.tag, lb.cnt FROM lb JOIN newest n ON lb.lang = n.lang AND lb.window_end = n.as_of
)
SELECT p.panel, s.slot, p.name, e.tag, e.cnt,
       CASE WHEN p.panel = 'global' THEN make_timestamp(tick.t) ELSE n.as_of END AS as_of
FROM panels p CROSS JOIN slots s CROSS JOIN tick
LEFT JOIN entries e ON e.panel = p.panel AND e.rnk = s.slot
LEFT JOIN newest n ON n.lang = p.panel
