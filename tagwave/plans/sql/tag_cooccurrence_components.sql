-- Connected components of tags linked by at least 3 shared posts; component = least tag.
WITH RECURSIVE post_tags AS (
  SELECT DISTINCT post_id, tag FROM (
    SELECT post_id, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS tag FROM feed_posts
  ) WHERE starts_with(tag, '#')
), edges AS (
  SELECT a.tag AS a, b.tag AS b FROM post_tags a JOIN post_tags b ON a.post_id = b.post_id AND a.tag < b.tag
  GROUP BY ALL HAVING count(*) >= 3
), both_ways AS (
  SELECT a, b FROM edges UNION ALL SELECT b, a FROM edges
), reach(tag, label) AS (
  SELECT a, a FROM both_ways
  UNION
  SELECT w.b, r.label FROM reach r JOIN both_ways w ON r.tag = w.a
), comp AS (
  SELECT tag, min(label) AS component FROM reach GROUP BY tag
)
SELECT tag, component, count(*) OVER (PARTITION BY component) AS size FROM comp
