-- One row per logged message id: its earliest copy, ties by payload (null first).
SELECT msg_id, feed, channel, sent_at, received_at, payload,
       count(*) OVER (PARTITION BY msg_id) AS copies
FROM board_messages
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, payload NULLS FIRST) = 1
