-- Every non-empty token of every post with its 1-based position.
WITH toks AS (
  SELECT post_id, ingested_at, lang,
         list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS arr
  FROM feed_posts
)
SELECT post_id, ingested_at, lang, CAST(unnest(range(1, len(arr) + 1)) AS BIGINT) AS pos, unnest(arr) AS token
FROM toks
