-- Tags entering, staying on and leaving each board against the previous board of its scope.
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
), idx AS (
  SELECT DISTINCT window_end, scope, lang FROM sb
), nxt AS (
  SELECT *, lead(window_end) OVER (PARTITION BY scope, lang ORDER BY window_end) AS next_end FROM idx
), prev AS (
  SELECT n.next_end AS window_end, sb.scope, sb.lang, sb.tag, sb.rnk AS prev_rnk, sb.cnt AS prev_cnt
  FROM sb JOIN nxt n ON sb.window_end = n.window_end AND sb.scope = n.scope AND sb.lang IS NOT DISTINCT FROM n.lang
  WHERE n.next_end IS NOT NULL
)
SELECT coalesce(c.window_end, p.window_end) AS window_end, coalesce(c.scope, p.scope) AS scope,
       CASE WHEN c.tag IS NULL THEN p.lang ELSE c.lang END AS lang, coalesce(c.tag, p.tag) AS tag,
       CASE WHEN p.tag IS NULL THEN 'enter' WHEN c.tag IS NULL THEN 'exit' ELSE 'update' END AS change,
       c.rnk, c.cnt, p.prev_rnk, p.prev_cnt
FROM sb c FULL OUTER JOIN prev p
  ON c.window_end = p.window_end AND c.scope = p.scope AND c.lang IS NOT DISTINCT FROM p.lang AND c.tag = p.tag
