-- inputs: traffic
-- Per UTC event hour: volume, means and the share of 'high' readings.
SELECT date_trunc('hour', event_time) AS hour_start,
  hour(date_trunc('hour', event_time)) IN (7, 8, 9, 17, 18, 19) AS rush_hour,
  count(*) AS readings,
  CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles,
  avg(vehicle_count) AS avg_vehicle_count,
  avg(average_speed) AS avg_speed,
  count(*) FILTER (WHERE congestion_level = 'high') / count(*) AS high_share
FROM traffic_readings
WHERE event_time IS NOT NULL
GROUP BY 1
