-- inputs: traffic
-- Every archive row (no location) plus every snapshot row (no lineage).
SELECT sensor_id, sensor_type, vehicle_count, average_speed, congestion_level, "timestamp",
  partition, "offset", NULL::STRUCT(latitude DOUBLE, longitude DOUBLE) AS location
FROM traffic_archive
UNION ALL
SELECT sensor_id, sensor_type, vehicle_count, average_speed, congestion_level, "timestamp",
  NULL::INTEGER, NULL::BIGINT, location
FROM traffic
