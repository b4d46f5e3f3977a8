-- inputs: traffic, weather, energy, mixed
-- Every position of every topic with the union of the columns.
SELECT topic, partition, "offset", sensor_id, sensor_type, latitude, longitude, event_time,
  vehicle_count, average_speed, congestion_level, temperature, humidity, pressure, wind_speed,
  power_consumption, voltage, current
FROM mixed
