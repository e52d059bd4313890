-- Arrival lag per UTC arrival day over rows with a sane clock.
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) AS rows,
  count(*) FILTER (WHERE received_at - created_at > INTERVAL 1 HOUR) AS late_over_1h,
  count(*) FILTER (WHERE received_at - created_at > INTERVAL 1 DAY) AS late_over_1d,
  CAST(max(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM user_events
WHERE created_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND created_at <= received_at
GROUP BY ALL
