-- Tags entering, staying and leaving between consecutive full global messages per feed.
WITH first AS (
  SELECT * FROM board_messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, payload NULLS FIRST) = 1
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY'
                 THEN CAST(json_extract(payload, '$[*]') AS JSON[]) END AS elems
  FROM first
), checked AS (
  SELECT *,
    CASE channel
      WHEN 'global' THEN coalesce(list_bool_and(list_transform(elems, lambda e:
          json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.tag') = 'VARCHAR', false)
          AND coalesce(json_type(e, '$.count') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(CAST(json_extract(e, '$.count') AS HUGEINT) >= 0, false))), true)
      WHEN 'by_lang' THEN coalesce(list_bool_and(list_transform(elems, lambda b:
          json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.lang') IN ('VARCHAR', 'NULL'), false)
          AND coalesce(json_type(b, '$.topTags') = 'ARRAY', false)
          AND coalesce(list_bool_and(list_transform(CAST(json_extract(b, '$.topTags[*]') AS JSON[]), lambda e:
              json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.tag') = 'VARCHAR', false)
              AND coalesce(json_type(e, '$.count') IN ('BIGINT', 'UBIGINT'), false)
              AND coalesce(CAST(json_extract(e, '$.count') AS HUGEINT) >= 0, false))), true))), true)
      ELSE false END AS ok
  FROM parsed WHERE elems IS NOT NULL
), boards AS (
  SELECT msg_id, feed, channel, sent_at, received_at, CAST(1 AS BIGINT) AS board_no, CAST(NULL AS VARCHAR) AS lang, elems AS entries
  FROM checked WHERE ok AND channel = 'global'
  UNION ALL
  SELECT msg_id, feed, channel, sent_at, received_at, CAST(b.i AS BIGINT), json_extract_string(elems[b.i], '$.lang'),
         CAST(json_extract(elems[b.i], '$.topTags[*]') AS JSON[])
  FROM checked, LATERAL (SELECT unnest(range(1, len(elems) + 1)) AS i) b
  WHERE ok AND channel = 'by_lang'
), flat AS (
  SELECT feed, msg_id, received_at, e.i AS pos, json_extract_string(entries[e.i], '$.tag') AS tag,
         CAST(json_extract(entries[e.i], '$.count') AS BIGINT) AS cnt
  FROM boards, LATERAL (SELECT unnest(range(1, len(entries) + 1)) AS i) e
  WHERE channel = 'global' AND len(entries) = 10
), ent AS (
  SELECT feed, msg_id, tag, CAST(min(pos) AS BIGINT) AS rnk, arg_min(cnt, pos) AS cnt FROM flat GROUP BY ALL
), nxt AS (
  SELECT *, lead(msg_id) OVER (PARTITION BY feed ORDER BY received_at, msg_id) AS next_id
  FROM (SELECT DISTINCT feed, msg_id, received_at FROM flat)
), prev AS (
  SELECT n.next_id AS msg_id, e.feed, e.tag, e.rnk AS prev_rnk, e.cnt AS prev_cnt
  FROM ent e JOIN nxt n ON e.feed = n.feed AND e.msg_id = n.msg_id WHERE n.next_id IS NOT NULL
)
SELECT coalesce(c.feed, p.feed) AS feed, coalesce(c.msg_id, p.msg_id) AS msg_id, coalesce(c.tag, p.tag) AS tag,
       CASE WHEN p.tag IS NULL THEN 'enter' WHEN c.tag IS NULL THEN 'exit' ELSE 'update' END AS change,
       c.rnk, c.cnt, p.prev_rnk, p.prev_cnt
FROM ent c FULL OUTER JOIN prev p ON c.feed = p.feed AND c.msg_id = p.msg_id AND c.tag = p.tag
