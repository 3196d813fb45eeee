-- Chart series: full boards of the global panel and featured languages, changes since the panel's previous full board, bar scale.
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
), featured AS (
  SELECT DISTINCT lang, position FROM lang_lists WHERE list_name = 'featured'
), pb AS (
  SELECT window_end, 'all' AS panel, 0 AS position, rnk, tag, cnt FROM gb
  UNION ALL SELECT lb.window_end, lb.lang, f.position, lb.rnk, lb.tag, lb.cnt FROM lb JOIN featured f ON lb.lang = f.lang
), fb AS (
  SELECT * FROM pb QUALIFY count(*) OVER (PARTITION BY window_end, panel) = 10
), nxt AS (
  SELECT *, lead(window_end) OVER (PARTITION BY panel ORDER BY window_end) AS next_end FROM (SELECT DISTINCT window_end, panel FROM fb)
), prev AS (
  SELECT n.next_end AS window_end, f.panel, f.position, f.tag, f.rnk AS prev_rnk, f.cnt AS prev_cnt
  FROM fb f JOIN nxt n ON f.window_end = n.window_end AND f.panel = n.panel WHERE n.next_end IS NOT NULL
), scale AS (
  SELECT window_end, panel, CAST(greatest(max(cnt), 5) AS BIGINT) AS scale_max FROM fb GROUP BY ALL
)
SELECT coalesce(c.window_end, p.window_end) AS window_end, coalesce(c.panel, p.panel) AS panel, coalesce(c.tag, p.tag) AS tag,
       CAST(coalesce(c.position, p.position) AS INTEGER) AS position,
       CASE WHEN p.tag IS NULL THEN 'enter' WHEN c.tag IS NULL THEN 'exit' ELSE 'update' END AS change,
       c.cnt, c.rnk, p.prev_cnt, p.prev_rnk, s.scale_max, c.cnt / s.scale_max AS ratio
FROM fb c FULL OUTER JOIN prev p ON c.window_end = p.window_end AND c.panel = p.panel AND c.tag = p.tag
JOIN scale s ON s.window_end = coalesce(c.window_end, p.window_end) AND s.panel = coalesce(c.panel, p.panel)
