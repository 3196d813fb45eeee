-- Daily volume per post language.
WITH t AS (
  SELECT *, list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda x: starts_with(x, '#')) AS tags
  FROM feed_posts
), dist AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, lang, count(DISTINCT tag) AS distinct_tags
  FROM (SELECT ingested_at, lang, unnest(tags) AS tag FROM t) GROUP BY ALL
)
SELECT a.day, a.lang, a.rows, a.posts, a.tagged_posts, a.tag_occurrences,
       coalesce(d.distinct_tags, 0) AS distinct_tags, a.authors
FROM (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, lang,
         count(*) AS rows, count(DISTINCT post_id) AS posts,
         count(DISTINCT post_id) FILTER (WHERE coalesce(len(tags), 0) > 0) AS tagged_posts,
         CAST(coalesce(sum(len(tags)), 0) AS BIGINT) AS tag_occurrences,
         count(DISTINCT author_id) AS authors
  FROM t GROUP BY ALL
) a LEFT JOIN dist d ON a.day = d.day AND a.lang IS NOT DISTINCT FROM d.lang
