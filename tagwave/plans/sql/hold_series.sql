-- Metric samples on a one-second grid from the first to the last sample, holding each key's last value.
WITH s AS (
  SELECT series_key, epoch_us(observed_at) AS t, max(value) AS value
  FROM series_points WHERE value IS NOT NULL GROUP BY ALL
), span AS (
  SELECT floor(min(epoch_us(observed_at)) / 1000000)::BIGINT * 1000000 AS lo,
         floor(max(epoch_us(observed_at)) / 1000000)::BIGINT * 1000000 AS hi
  FROM series_points
), c AS (
  SELECT *, lead(t) OVER (PARTITION BY series_key ORDER BY t) AS nxt FROM s
), grid AS (
  SELECT unnest(generate_series(lo, hi, 1000000)) AS g FROM span
)
SELECT series_key, make_timestamp(g) AS ts, value FROM c JOIN grid ON g >= t AND (nxt IS NULL OR g < nxt)
