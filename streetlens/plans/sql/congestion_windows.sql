-- inputs: traffic
-- Per sensor and 1-minute tumbling window: means over all rows of the window
-- and the number of 'high' rows; windows without a 'high' row are dropped.
SELECT sensor_id,
  time_bucket(INTERVAL '1 minute', event_time) AS window_start,
  time_bucket(INTERVAL '1 minute', event_time) + INTERVAL '1 minute' AS window_end,
  avg(vehicle_count) AS avg_vehicle_count,
  avg(average_speed) AS avg_speed,
  count(*) FILTER (WHERE congestion_level = 'high') AS high_congestion_count
FROM traffic_readings
WHERE event_time IS NOT NULL
GROUP BY sensor_id, window_start, window_end
HAVING count(*) FILTER (WHERE congestion_level = 'high') > 0
