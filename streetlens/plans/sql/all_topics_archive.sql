-- inputs: traffic, weather, energy, mixed
-- Rows and distinct sensors per written (topic, UTC event date) partition.
SELECT topic, CAST(event_time AS DATE) AS event_date, count(*) AS rows, count(DISTINCT sensor_id) AS sensors
FROM mixed GROUP BY 1, 2
