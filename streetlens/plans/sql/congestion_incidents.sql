-- inputs: traffic
-- Severe congestion readings chained by links of at most 2 km and 10 minutes:
-- every pair is compared, and labels spread over the links until they settle.
WITH RECURSIVE jams AS MATERIALIZED (
  SELECT partition, "offset", sensor_id, average_speed, event_time, location.latitude AS lat, location.longitude AS lon,
    row_number() OVER (ORDER BY event_time, partition, "offset") AS id
  FROM traffic_readings
  WHERE congestion_level = 'high' AND average_speed < 25 AND event_time IS NOT NULL
    AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL
), links AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM jams a JOIN jams b
    ON abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 600000000
    AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 2
), reached AS (
  SELECT id AS origin, id FROM jams
  UNION
  SELECT r.origin, l.b FROM reached r JOIN links l ON r.id = l.a
), incidents AS (
  SELECT id, min(origin) AS incident FROM reached GROUP BY id
)
SELECT arg_min(partition, id) AS partition, arg_min("offset", id) AS "offset", min(event_time) AS started_at,
  max(event_time) AS ended_at, count(*) AS readings, count(DISTINCT sensor_id) AS sensors, min(average_speed) AS min_speed
FROM jams JOIN incidents USING (id) GROUP BY incident
