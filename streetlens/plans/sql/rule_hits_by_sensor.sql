-- inputs: traffic
-- Per sensor and rule with at least one hit: hits, the sensor's readings, rate.
WITH per_sensor AS (
  SELECT sensor_id, count(*) AS readings,
    count(*) FILTER (WHERE congestion_level = 'high' AND average_speed < 25) AS severe_congestion,
    count(*) FILTER (WHERE vehicle_count > 120) AS high_volume,
    count(*) FILTER (WHERE average_speed < 15 OR average_speed > 120) AS speed_anomaly
  FROM traffic GROUP BY sensor_id
), stacked AS (
  SELECT sensor_id, 'severe_congestion' AS rule, severe_congestion AS hits, readings FROM per_sensor
  UNION ALL SELECT sensor_id, 'high_volume', high_volume, readings FROM per_sensor
  UNION ALL SELECT sensor_id, 'speed_anomaly', speed_anomaly, readings FROM per_sensor
)
SELECT sensor_id, rule, hits, readings, hits / readings AS hit_rate FROM stacked WHERE hits > 0
