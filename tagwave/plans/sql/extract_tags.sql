-- Every hashtag occurrence with its position among the post's non-empty tokens.
WITH toks AS (
  SELECT post_id, ingested_at, lang,
         list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS arr
  FROM feed_posts
), flat AS (
  SELECT post_id, ingested_at, lang, unnest(arr) AS token, unnest(range(1, len(arr) + 1)) AS pos FROM toks
)
SELECT post_id, ingested_at, lang, CAST(pos AS BIGINT) AS pos, token AS tag
FROM flat WHERE starts_with(token, '#')
