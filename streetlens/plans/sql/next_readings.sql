-- inputs: traffic
-- The first 10 messages, in arrival order, among each partition's last five offsets.
WITH starts AS (SELECT partition, max("offset") - 4 AS start_offset FROM traffic GROUP BY partition)
SELECT t.partition, t."offset", t.log_time, t.sensor_id, t.vehicle_count, t.average_speed, t.congestion_level, t."timestamp"
FROM traffic t JOIN starts s USING (partition)
WHERE t."offset" >= s.start_offset
ORDER BY t.log_time, t.partition, t."offset"
LIMIT 10
