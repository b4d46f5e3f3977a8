-- inputs: traffic, arrivals
-- Per full 100-message window and sensor.
SELECT window_id, sensor_id, count(*) AS messages,
  coalesce(sum(average_speed), 0.0) AS total_speed,
  CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS total_vehicles,
  count(*) FILTER (WHERE congestion_level = 'high') AS high_congestion_count
FROM full_arrivals
GROUP BY window_id, sensor_id
