-- One row per reading and metric outside its expected range (bounds
-- inclusive, UTC hours; null values never flagged; period ranges skipped
-- without an event time).
violations AS (
  SELECT topic, partition, "offset", sensor_id, metric, value, low, high FROM (
    SELECT topic, partition, "offset", sensor_id, 'vehicle_count' AS metric, CAST(vehicle_count AS DOUBLE) AS value,
      CASE WHEN hour(event_time) IN (7, 8, 9, 17, 18, 19) THEN 80.0 ELSE 20.0 END AS low,
      CASE WHEN hour(event_time) IN (7, 8, 9, 17, 18, 19) THEN 150.0 ELSE 60.0 END AS high
    FROM traffic_readings WHERE event_time IS NOT NULL
    UNION ALL
    SELECT topic, partition, "offset", sensor_id, 'average_speed', average_speed,
      CASE WHEN hour(event_time) IN (7, 8, 9, 17, 18, 19) THEN 20.0 ELSE 40.0 END,
      CASE WHEN hour(event_time) IN (7, 8, 9, 17, 18, 19) THEN 40.0 ELSE 80.0 END
    FROM traffic_readings WHERE event_time IS NOT NULL
    UNION ALL SELECT topic, partition, "offset", sensor_id, 'temperature', temperature, 15.0, 30.0 FROM weather_readings
    UNION ALL SELECT topic, partition, "offset", sensor_id, 'humidity', humidity, 40.0, 80.0 FROM weather_readings
    UNION ALL SELECT topic, partition, "offset", sensor_id, 'pressure', pressure, 1000.0, 1025.0 FROM weather_readings
    UNION ALL SELECT topic, partition, "offset", sensor_id, 'wind_speed', wind_speed, 0.0, 25.0 FROM weather_readings
    UNION ALL
    SELECT topic, partition, "offset", sensor_id, 'power_consumption', power_consumption,
      CASE WHEN hour(event_time) BETWEEN 6 AND 22 THEN 2000.0 ELSE 500.0 END,
      CASE WHEN hour(event_time) BETWEEN 6 AND 22 THEN 5000.0 ELSE 1500.0 END
    FROM energy_readings WHERE event_time IS NOT NULL
    UNION ALL SELECT topic, partition, "offset", sensor_id, 'voltage', voltage, 220.0, 240.0 FROM energy_readings
  )
  WHERE value IS NOT NULL AND (value < low OR value > high)
)
