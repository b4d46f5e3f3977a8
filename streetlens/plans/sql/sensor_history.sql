-- inputs: traffic
-- First 100 rows of sensor TRAFFIC_0042 by partition and offset, with its full count.
WITH m AS (SELECT * FROM traffic WHERE sensor_id = 'TRAFFIC_0042')
SELECT sensor_id, sensor_type, vehicle_count, average_speed, congestion_level, "timestamp", partition, "offset",
  (SELECT count(*) FROM m) AS record_count
FROM m
ORDER BY partition, "offset"
LIMIT 100
