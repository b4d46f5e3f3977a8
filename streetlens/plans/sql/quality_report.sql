-- inputs: traffic, weather, energy, mixed, envelopes, violations
-- Per topic: stored rows, positions, replays and quality counts over positions.
WITH stored AS (SELECT topic, count(*) AS stored FROM envelopes GROUP BY topic),
flags AS (
  SELECT m.topic,
    NOT m.is_object AS undecodable,
    m.is_object AND CASE m.topic
      WHEN 'traffic-sensors' THEN vehicle_count IS NULL AND average_speed IS NULL AND congestion_level IS NULL
      WHEN 'weather-sensors' THEN temperature IS NULL AND humidity IS NULL AND pressure IS NULL AND wind_speed IS NULL
      ELSE power_consumption IS NULL AND voltage IS NULL AND current IS NULL END AS header_only,
    m.is_object AND event_time IS NULL AS missing_time,
    m.is_object AND (sensor_id IS NULL OR sensor_id = '') AS missing_id,
    EXISTS (SELECT 1 FROM violations v WHERE v.topic = m.topic AND v.partition = m.partition AND v."offset" = m."offset") AS out_of_range
  FROM mixed m
)
SELECT f.topic, s.stored, count(*) AS positions, s.stored - count(*) AS replayed,
  count(*) FILTER (WHERE undecodable) AS undecodable,
  count(*) FILTER (WHERE header_only) AS header_only,
  count(*) FILTER (WHERE missing_time) AS missing_time,
  count(*) FILTER (WHERE missing_id) AS missing_id,
  count(*) FILTER (WHERE out_of_range) AS out_of_range
FROM flags f JOIN stored s USING (topic)
GROUP BY f.topic, s.stored
