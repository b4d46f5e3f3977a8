-- inputs: traffic, weather, energy, mixed
-- Per topic: log time minus event time in seconds.
WITH lagged AS (
  SELECT topic, (epoch_us(log_time) - epoch_us(event_time)) / 1e6 AS lag FROM mixed WHERE event_time IS NOT NULL
)
SELECT topic, count(*) AS readings,
  count(*) FILTER (WHERE lag > 5) AS over_5s,
  count(*) FILTER (WHERE lag > 600) AS over_10min,
  count(*) FILTER (WHERE lag < 0) AS ahead,
  avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM lagged GROUP BY topic
