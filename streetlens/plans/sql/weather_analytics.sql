-- inputs: weather
-- Per weather sensor and UTC date: min, mean and max of each metric.
SELECT sensor_id, CAST(event_time AS DATE) AS event_date, count(*) AS readings,
  min(temperature) AS min_temperature, avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
  min(humidity) AS min_humidity, avg(humidity) AS avg_humidity, max(humidity) AS max_humidity,
  min(pressure) AS min_pressure, avg(pressure) AS avg_pressure, max(pressure) AS max_pressure,
  min(wind_speed) AS min_wind_speed, avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed
FROM weather_readings
WHERE event_time IS NOT NULL
GROUP BY ALL
