-- inputs: traffic
-- Per decoded sensor id (null ids one group, undecodable rows included).
SELECT sensor_id, count(*) AS total_records, avg(vehicle_count) AS avg_vehicles,
  avg(average_speed) AS avg_speed, max(vehicle_count) AS max_vehicles
FROM traffic GROUP BY sensor_id
