-- Boards held per feed and language after replaying the valid by-language messages in arrival order.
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
), held AS (
  SELECT * FROM boards WHERE channel = 'by_lang'
  QUALIFY row_number() OVER (PARTITION BY feed, lang ORDER BY received_at DESC, msg_id DESC, board_no DESC) = 1
)
SELECT feed, lang, CAST(e.i AS BIGINT) AS rnk, json_extract_string(entries[e.i], '$.tag') AS tag,
       CAST(json_extract(entries[e.i], '$.count') AS BIGINT) AS cnt, msg_id, sent_at
FROM held, LATERAL (SELECT unnest(range(1, len(entries) + 1)) AS i) e
