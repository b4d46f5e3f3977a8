-- Generator lines routed by exact sensor type; others rejected with a reason.
lines AS (
  SELECT line_no, line, j,
    CASE WHEN json_type(j, '$.sensor_type') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_type') END AS sensor_type,
    CASE WHEN json_type(j, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_id') END AS sensor_id
  FROM (
    SELECT line_no, line,
      CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line) = 'OBJECT' THEN line END) END AS j
    FROM record_lines
  )
),
routed AS (
  SELECT *,
    CASE sensor_type WHEN 'traffic' THEN 'traffic-sensors' WHEN 'weather' THEN 'weather-sensors'
                     WHEN 'energy' THEN 'energy-sensors' END AS topic,
    CASE WHEN j IS NULL THEN 'unparseable' WHEN sensor_type IS NULL THEN 'missing_type'
         WHEN sensor_type NOT IN ('traffic', 'weather', 'energy') THEN 'unknown_type' END AS reason
  FROM lines
)
