-- inputs: traffic
-- One row: rows, snapshot columns, distinct ids, five most frequent ids.
SELECT (SELECT count(*) FROM traffic) AS total_records,
  ['sensor_id', 'sensor_type', 'vehicle_count', 'average_speed', 'congestion_level', 'timestamp', 'location'] AS columns,
  (SELECT count(DISTINCT sensor_id) FROM traffic) AS unique_sensors,
  (SELECT list({'sensor_id': sensor_id, 'records': records} ORDER BY records DESC, sensor_id)
   FROM (SELECT sensor_id, count(*) AS records FROM traffic WHERE sensor_id IS NOT NULL
         GROUP BY sensor_id ORDER BY records DESC, sensor_id LIMIT 5)) AS top_sensors
