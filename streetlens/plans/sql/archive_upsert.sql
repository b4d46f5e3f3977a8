-- inputs: traffic
-- Log rows replace archive rows at the same (partition, offset); others kept.
SELECT sensor_id, sensor_type, vehicle_count, average_speed, congestion_level, "timestamp", partition, "offset"
FROM traffic
UNION ALL
SELECT a.sensor_id, a.sensor_type, a.vehicle_count, a.average_speed, a.congestion_level, a."timestamp", a.partition, a."offset"
FROM traffic_archive a
WHERE NOT EXISTS (SELECT 1 FROM traffic t WHERE t.partition = a.partition AND t."offset" = a."offset")
