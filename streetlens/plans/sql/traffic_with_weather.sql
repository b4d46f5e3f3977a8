-- inputs: traffic, weather
-- Every traffic reading with the nearest complete weather reading from the hour
-- before it: all pairs are compared.
WITH t AS (
  SELECT *, location.latitude AS lat, location.longitude AS lon FROM traffic_readings
), w AS (
  SELECT *, location.latitude AS lat, location.longitude AS lon FROM weather_readings
  WHERE temperature + humidity + pressure + wind_speed IS NOT NULL
), pairs AS (
  SELECT t.partition, t."offset", w.partition AS weather_partition, w."offset" AS weather_offset, w.event_time AS weather_time,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(w.lat - t.lat) / 2), 2)
      + cos(radians(t.lat)) * cos(radians(w.lat)) * pow(sin(radians(w.lon - t.lon) / 2), 2)))) AS distance_km
  FROM t JOIN w ON w.event_time <= t.event_time AND t.event_time < w.event_time + INTERVAL 1 HOUR
  WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL AND w.lat IS NOT NULL AND w.lon IS NOT NULL
), best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (
    PARTITION BY partition, "offset" ORDER BY distance_km, weather_time DESC, weather_partition DESC, weather_offset DESC) = 1
)
SELECT t.partition, t."offset", t.sensor_id, t.event_time, t.vehicle_count, t.average_speed, t.congestion_level,
  weather_partition, weather_offset, w.sensor_id AS weather_sensor_id, distance_km,
  w.temperature, w.humidity, w.pressure, w.wind_speed
FROM t LEFT JOIN best b ON t.partition = b.partition AND t."offset" = b."offset"
LEFT JOIN w ON w.partition = weather_partition AND w."offset" = weather_offset
