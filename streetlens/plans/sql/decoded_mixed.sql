-- All three topics as one feed with the union of their columns.
mixed AS (
  SELECT topic, partition, "offset", log_time, is_object, sensor_id, sensor_type,
    location.latitude AS latitude, location.longitude AS longitude, event_time,
    vehicle_count, average_speed, congestion_level,
    NULL::DOUBLE AS temperature, NULL::DOUBLE AS humidity, NULL::DOUBLE AS pressure, NULL::DOUBLE AS wind_speed,
    NULL::DOUBLE AS power_consumption, NULL::DOUBLE AS voltage, NULL::DOUBLE AS current
  FROM traffic_readings
  UNION ALL
  SELECT topic, partition, "offset", log_time, is_object, sensor_id, sensor_type,
    location.latitude, location.longitude, event_time,
    NULL::INTEGER, NULL::DOUBLE, NULL::VARCHAR,
    temperature, humidity, pressure, wind_speed, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
  FROM weather_readings
  UNION ALL
  SELECT topic, partition, "offset", log_time, is_object, sensor_id, sensor_type,
    location.latitude, location.longitude, event_time,
    NULL::INTEGER, NULL::DOUBLE, NULL::VARCHAR,
    NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, power_consumption, voltage, current
  FROM energy_readings
)
