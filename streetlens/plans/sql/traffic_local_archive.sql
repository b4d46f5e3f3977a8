-- inputs: traffic
-- Per sensor id over valid readings: count and speed both present.
SELECT sensor_id, count(*) AS total_records, avg(vehicle_count) AS avg_vehicles,
  avg(average_speed) AS avg_speed, max(vehicle_count) AS max_vehicles
FROM traffic WHERE vehicle_count IS NOT NULL AND average_speed IS NOT NULL
GROUP BY sensor_id
