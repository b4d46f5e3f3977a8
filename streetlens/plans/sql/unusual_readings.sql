-- inputs: traffic, weather, energy
-- Values more than 3 sample standard deviations from the mean of their sensor,
-- metric and hour of the day.
WITH wide AS (
  SELECT topic, partition, "offset", sensor_id, event_time, unnest([
    {'metric': 'vehicle_count', 'value': CAST(vehicle_count AS DOUBLE)}, {'metric': 'average_speed', 'value': average_speed}], recursive := true)
  FROM traffic_readings
  UNION ALL SELECT topic, partition, "offset", sensor_id, event_time, unnest([{'metric': 'temperature', 'value': temperature},
    {'metric': 'humidity', 'value': humidity}, {'metric': 'pressure', 'value': pressure}, {'metric': 'wind_speed', 'value': wind_speed}], recursive := true)
  FROM weather_readings
  UNION ALL SELECT topic, partition, "offset", sensor_id, event_time, unnest([{'metric': 'power_consumption', 'value': power_consumption},
    {'metric': 'voltage', 'value': voltage}, {'metric': 'current', 'value': current}], recursive := true)
  FROM energy_readings
), based AS (
  SELECT *, avg(value) OVER same AS baseline_mean, stddev_samp(value) OVER same AS baseline_stddev, min(value) OVER same < max(value) OVER same AS differ
  FROM wide WHERE value IS NOT NULL AND event_time IS NOT NULL AND sensor_id <> ''
  WINDOW same AS (PARTITION BY topic, sensor_id, metric, hour(event_time))
)
SELECT topic, partition, "offset", metric, sensor_id, event_time, value, baseline_mean, baseline_stddev,
  (value - baseline_mean) / baseline_stddev AS deviations
FROM based WHERE differ AND abs(value - baseline_mean) > 3 * baseline_stddev
