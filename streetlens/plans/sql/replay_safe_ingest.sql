-- inputs: traffic
-- One row per distinct position, location flattened.
SELECT topic, partition, "offset", sensor_id, sensor_type, vehicle_count, average_speed, congestion_level,
  "timestamp", location.latitude AS latitude, location.longitude AS longitude
FROM traffic
