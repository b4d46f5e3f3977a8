-- inputs: traffic
-- The 10 readings with the newest event times.
SELECT partition, "offset", event_time, sensor_id, vehicle_count, average_speed, congestion_level
FROM traffic_readings
WHERE event_time IS NOT NULL
ORDER BY event_time DESC, log_time DESC, partition DESC, "offset" DESC
LIMIT 10
