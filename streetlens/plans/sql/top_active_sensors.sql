-- inputs: traffic
-- The ten sensors with most valid readings; ties by id (binary order, null last).
WITH s AS (
  SELECT sensor_id, count(*) AS total_records, avg(vehicle_count) AS avg_vehicles,
    avg(average_speed) AS avg_speed, max(vehicle_count) AS max_vehicles
  FROM traffic WHERE vehicle_count IS NOT NULL AND average_speed IS NOT NULL
  GROUP BY sensor_id
)
SELECT *, CAST(row_number() OVER (ORDER BY total_records DESC, sensor_id ASC NULLS LAST) AS INTEGER) AS rank
FROM s
ORDER BY rank
LIMIT 10
