-- inputs: traffic, weather, energy, mixed
-- Readings inside the box only with latitude and longitude swapped.
SELECT topic, sensor_id, CAST(event_time AS DATE) AS event_date, count(*) AS readings
FROM mixed
WHERE latitude BETWEEN 28 AND 29 AND longitude BETWEEN 40 AND 41
GROUP BY 1, 2, 3
