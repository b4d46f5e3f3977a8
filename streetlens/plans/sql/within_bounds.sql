-- inputs: traffic, weather, energy, mixed
-- Readings inside latitude 40-41 and longitude 28-29, inclusive.
SELECT topic, partition, "offset", sensor_id, latitude, longitude
FROM mixed
WHERE latitude BETWEEN 40 AND 41 AND longitude BETWEEN 28 AND 29
