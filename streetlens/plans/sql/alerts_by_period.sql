-- inputs: traffic
-- Rule hits inside and outside rush hours (UTC hours 7-9 and 17-19).
WITH per_period AS (
  SELECT hour(event_time) IN (7, 8, 9, 17, 18, 19) AS rush_hour, count(*) AS readings,
    count(*) FILTER (WHERE congestion_level = 'high' AND average_speed < 25) AS severe_congestion,
    count(*) FILTER (WHERE vehicle_count > 120) AS high_volume,
    count(*) FILTER (WHERE average_speed < 15 OR average_speed > 120) AS speed_anomaly
  FROM traffic_readings WHERE event_time IS NOT NULL GROUP BY 1
), stacked AS (
  SELECT 'severe_congestion' AS rule, rush_hour, readings, severe_congestion AS hits FROM per_period
  UNION ALL SELECT 'high_volume', rush_hour, readings, high_volume FROM per_period
  UNION ALL SELECT 'speed_anomaly', rush_hour, readings, speed_anomaly FROM per_period
)
SELECT rule, rush_hour, readings, hits, hits / readings AS hit_rate FROM stacked
