-- inputs: traffic, arrivals
-- 1-minute windows over the rows that are not late: a row is late when its
-- window ends at or before the largest earlier event time minus 5 seconds.
WITH marked AS (
  SELECT *, time_bucket(INTERVAL '1 minute', event_time) AS window_start,
    max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL '5 seconds' AS watermark
  FROM arrivals
), kept AS (
  SELECT * FROM marked
  WHERE event_time IS NOT NULL AND NOT coalesce(window_start + INTERVAL '1 minute' <= watermark, false)
)
SELECT sensor_id, window_start, window_start + INTERVAL '1 minute' AS window_end,
  avg(vehicle_count) AS avg_vehicle_count, avg(average_speed) AS avg_speed,
  count(*) FILTER (WHERE congestion_level = 'high') AS high_congestion_count
FROM kept
GROUP BY sensor_id, window_start
HAVING count(*) FILTER (WHERE congestion_level = 'high') > 0
