-- Language boards by creation time, read in one pass: windows ending at least 10 minutes before the latest creation time.
WITH tokens AS (
  SELECT created_at, lang, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS tag
  FROM feed_posts WHERE created_at IS NOT NULL
), counts AS (
  SELECT make_timestamp((floor(epoch_us(created_at) / 5000000)::BIGINT + i) * 5000000) AS window_end,
         lang, tag, count(*) AS cnt
  FROM tokens, range(1, 13) r(i) WHERE starts_with(tag, '#') GROUP BY ALL
)
SELECT window_end, lang, CAST(row_number() OVER (PARTITION BY window_end, lang ORDER BY cnt DESC, tag) AS BIGINT) AS rnk,
       tag, cnt
FROM counts
WHERE epoch_us(window_end) <= (SELECT max(epoch_us(created_at)) FROM feed_posts) - 600000000
QUALIFY rnk <= 10
