-- inputs: traffic
-- Per 0.01-degree cell (decimal rounding, halves away from zero).
SELECT CAST(round(CAST(location.latitude AS DECIMAL(18, 6)), 2) AS DOUBLE) AS cell_latitude,
  CAST(round(CAST(location.longitude AS DECIMAL(18, 6)), 2) AS DOUBLE) AS cell_longitude,
  count(*) AS readings,
  count(DISTINCT sensor_id) AS sensors,
  count(*) FILTER (WHERE congestion_level = 'high') AS high_congestion_count,
  avg(average_speed) AS avg_speed
FROM traffic
WHERE location.latitude IS NOT NULL AND location.longitude IS NOT NULL
GROUP BY 1, 2
