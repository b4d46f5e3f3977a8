-- Weather readings overlaid with the newest same-cell observation that is
-- 0 to under 600 seconds older than the reading (ties: larger fetch id).
enriched AS (
  WITH r AS (
    SELECT partition, "offset", sensor_id, event_time, temperature, humidity, pressure, wind_speed,
      CAST(round(CAST(location.latitude AS DECIMAL(18, 6)), 2) AS DOUBLE) AS cell_latitude,
      CAST(round(CAST(location.longitude AS DECIMAL(18, 6)), 2) AS DOUBLE) AS cell_longitude
    FROM weather_readings
  ), best AS (
    SELECT r.partition, r."offset",
      arg_max({'fetch_id': o.fetch_id, 'temperature': o.temperature, 'humidity': o.humidity,
               'pressure': o.pressure, 'wind_speed': o.wind_speed},
              {'f': o.fetched_at, 'i': o.fetch_id}) AS o
    FROM r JOIN observations o
      ON r.cell_latitude = o.cell_latitude AND r.cell_longitude = o.cell_longitude
     AND o.fetched_at <= r.event_time
     AND epoch_us(r.event_time) - epoch_us(o.fetched_at) < 600000000
    GROUP BY r.partition, r."offset"
  )
  SELECT r.partition, r."offset", r.sensor_id, r.event_time,
    CASE WHEN b.o IS NULL THEN r.temperature ELSE b.o.temperature END AS temperature,
    CASE WHEN b.o IS NULL THEN r.humidity ELSE b.o.humidity END AS humidity,
    CASE WHEN b.o IS NULL THEN r.pressure ELSE b.o.pressure END AS pressure,
    CASE WHEN b.o IS NULL THEN r.wind_speed ELSE b.o.wind_speed END AS wind_speed,
    CASE WHEN b.o IS NULL THEN 'simulated' ELSE 'observed' END AS source,
    b.o.fetch_id AS fetch_id
  FROM r LEFT JOIN best b USING (partition, "offset")
)
