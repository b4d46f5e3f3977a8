-- Fields and JSON types of every record, at any depth, one log position once.
WITH RECURSIVE logs AS (
  SELECT * FROM traffic_log UNION ALL SELECT * FROM weather_log UNION ALL SELECT * FROM energy_log
), objects AS (
  SELECT topic, timezone('UTC', "timestamp") AS seen, txt AS j
  FROM (SELECT DISTINCT ON (topic, partition, "offset") *, decode(value) AS txt FROM logs)
  WHERE CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END
), fields AS (
  SELECT topic, seen, '' AS field, CAST(j AS JSON) AS value FROM objects
  UNION ALL
  SELECT topic, seen, field || '.' || k, json_extract(value, '$."' || k || '"')
  FROM (SELECT *, unnest(json_keys(value)) AS k FROM fields WHERE json_type(value) = 'OBJECT')
), typed AS (
  SELECT topic, seen, field[2:] AS field, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM fields WHERE field <> ''
), declared AS (
  SELECT * FROM (VALUES ('sensor_id', 'string'), ('sensor_type', 'string'), ('timestamp', 'string'), ('location', 'object'),
    ('location.latitude', 'number'), ('location.longitude', 'number')) h(field, kind), (VALUES ('traffic-sensors'), ('weather-sensors'), ('energy-sensors')) t(topic)
  UNION ALL SELECT * FROM (VALUES ('vehicle_count', 'number', 'traffic-sensors'), ('average_speed', 'number', 'traffic-sensors'),
    ('congestion_level', 'string', 'traffic-sensors'), ('temperature', 'number', 'weather-sensors'), ('humidity', 'number', 'weather-sensors'),
    ('pressure', 'number', 'weather-sensors'), ('wind_speed', 'number', 'weather-sensors'), ('power_consumption', 'number', 'energy-sensors'),
    ('voltage', 'number', 'energy-sensors'), ('current', 'number', 'energy-sensors'))
)
SELECT t.topic, t.field, json_type, count(*) AS readings, min(seen) AS first_seen, max(seen) AS last_seen,
  coalesce(any_value(kind) IS NOT NULL AND json_type IN ('null', any_value(kind)), false) AS declared
FROM typed t LEFT JOIN declared d ON t.topic = d.topic AND t.field = d.field GROUP BY t.topic, t.field, json_type
