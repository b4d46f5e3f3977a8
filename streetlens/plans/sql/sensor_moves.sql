-- inputs: traffic, weather, energy, mixed
-- Readings of each sensor in time order, at places (coordinates to 4 decimals)
-- seen at least 3 times; each reading from another place than the one before.
WITH located AS (
  SELECT topic, sensor_id, event_time,
    CAST(round(CAST(latitude AS DECIMAL(18, 6)), 4) AS DOUBLE) AS latitude,
    CAST(round(CAST(longitude AS DECIMAL(18, 6)), 4) AS DOUBLE) AS longitude
  FROM mixed
  WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_time IS NOT NULL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY topic, sensor_id, latitude, longitude) AS readings FROM located
), ordered AS (
  SELECT *, lag(latitude) OVER w AS from_latitude, lag(longitude) OVER w AS from_longitude, lag(event_time) OVER w AS last_seen_before
  FROM counted WHERE readings >= 3
  WINDOW w AS (PARTITION BY topic, sensor_id ORDER BY event_time, latitude, longitude)
)
SELECT topic, sensor_id, event_time AS moved_at, last_seen_before,
  from_latitude, from_longitude, latitude AS to_latitude, longitude AS to_longitude,
  2 * 6371.0088 * asin(sqrt(pow(sin(radians(latitude - from_latitude) / 2), 2)
    + cos(radians(from_latitude)) * cos(radians(latitude)) * pow(sin(radians(longitude - from_longitude) / 2), 2))) AS distance_km,
  readings AS readings_at_new_place
FROM ordered
WHERE latitude <> from_latitude OR longitude <> from_longitude
