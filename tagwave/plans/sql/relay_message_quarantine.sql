-- Logged messages that fail validation, earliest copy per msg_id, with the reason.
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
  FROM parsed
)
SELECT msg_id, feed, channel, sent_at, received_at, payload,
  CASE WHEN payload IS NULL THEN 'null payload'
       WHEN NOT json_valid(payload) THEN 'malformed json'
       WHEN json_type(payload) <> 'ARRAY' THEN 'not an array'
       WHEN channel NOT IN ('global', 'by_lang') THEN 'unknown channel'
       WHEN channel = 'global' THEN 'invalid entry'
       ELSE 'invalid board' END AS reason
FROM checked WHERE elems IS NULL OR NOT ok
