-- Expected ticks with no logged message, per feed and channel.
WITH sends AS (
  SELECT DISTINCT feed, epoch_us(sent_at) AS t FROM board_messages
), steps AS (
  SELECT feed, min(d) AS step FROM (
    SELECT feed, t - lag(t) OVER (PARTITION BY feed ORDER BY t) AS d FROM sends
  ) WHERE d > 0 GROUP BY feed
), spans AS (
  SELECT feed, channel, min(epoch_us(sent_at)) AS lo, max(epoch_us(sent_at)) AS hi FROM board_messages GROUP BY ALL
), expected AS (
  SELECT s.feed, s.channel, unnest(generate_series(s.lo, s.hi, st.step)) AS t FROM spans s JOIN steps st USING (feed)
)
SELECT e.feed, e.channel, make_timestamp(e.t) AS missing_at FROM expected e
WHERE NOT EXISTS (
  SELECT 1 FROM board_messages m WHERE m.feed = e.feed AND m.channel = e.channel AND epoch_us(m.sent_at) = e.t
)
