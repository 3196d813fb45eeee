-- Alerts of the relay's idle rule over logged global messages whose payload is a JSON array, per feed.
WITH RECURSIVE msgs AS (
  SELECT feed, msg_id, received_at, json_array_length(payload) = 0 AS is_empty,
         row_number() OVER (PARTITION BY feed ORDER BY received_at, msg_id) AS i
  FROM board_messages
  WHERE channel = 'global' AND json_valid(payload) AND json_type(payload) = 'ARRAY'
), walk AS (
  SELECT feed, CAST(0 AS BIGINT) AS i, 0 AS n, false AS alert FROM (SELECT DISTINCT feed FROM msgs)
  UNION ALL
  SELECT m.feed, m.i, CASE WHEN w.n > 3 THEN 0 WHEN m.is_empty THEN w.n + 1 ELSE w.n END, w.n > 3
  FROM walk w JOIN msgs m ON m.feed = w.feed AND m.i = w.i + 1
)
SELECT m.feed, CAST(row_number() OVER (PARTITION BY m.feed ORDER BY m.i) AS BIGINT) AS alert_no, m.msg_id, m.received_at
FROM walk w JOIN msgs m ON m.feed = w.feed AND m.i = w.i
WHERE w.alert
