-- Delivery lag of logged messages per feed, channel and UTC hour of sending.
WITH t AS (
  SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1000.0 AS lag FROM board_messages
)
SELECT feed, channel, make_timestamp(floor(epoch_us(sent_at) / 3600000000)::BIGINT * 3600000000) AS hour,
       count(*) AS rows, count(DISTINCT msg_id) AS messages,
       CAST(floor(min(lag)) AS BIGINT) AS min_lag_ms, CAST(floor(max(lag)) AS BIGINT) AS max_lag_ms,
       avg(lag) AS avg_lag_ms, count(*) FILTER (WHERE lag > 60000) AS late_rows
FROM t GROUP BY ALL
