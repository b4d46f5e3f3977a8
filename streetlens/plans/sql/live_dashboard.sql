-- inputs: traffic, weather, energy, mixed
-- Newest located reading of every sensor, summed up per 0.1-degree district.
WITH newest AS (
  SELECT * FROM mixed WHERE sensor_id <> '' AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, sensor_id ORDER BY event_time DESC, log_time DESC, partition DESC, "offset" DESC) = 1
)
SELECT CAST(round(CAST(latitude AS DECIMAL(18, 6)), 1) AS DOUBLE) AS district_latitude,
  CAST(round(CAST(longitude AS DECIMAL(18, 6)), 1) AS DOUBLE) AS district_longitude,
  count(*) FILTER (WHERE topic = 'traffic-sensors') AS traffic_sensors,
  count(*) FILTER (WHERE congestion_level = 'high') AS congested_sensors,
  avg(average_speed) AS avg_speed, avg(temperature) AS avg_temperature, sum(power_consumption) AS total_power, max(event_time) AS updated_at
FROM newest GROUP BY 1, 2
