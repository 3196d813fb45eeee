-- Daily data-quality figures per feed.
WITH t AS (
  SELECT *, len(list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda x: starts_with(x, '#'))) AS n_tags
  FROM feed_posts
)
SELECT feed, CAST(timezone('UTC', ingested_at) AS DATE) AS day,
       count(*) AS rows, count(DISTINCT post_id) AS posts, count(*) - count(DISTINCT post_id) AS repeated,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE lang IS NULL) AS null_lang,
       count(*) FILTER (WHERE created_at IS NULL) AS null_created,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created_at) > 60000000) AS late,
       count(*) FILTER (WHERE created_at > ingested_at) AS future,
       count(*) FILTER (WHERE coalesce(n_tags, 0) = 0) AS tagless,
       CAST(coalesce(sum(n_tags), 0) AS BIGINT) AS tag_occurrences
FROM t GROUP BY ALL
