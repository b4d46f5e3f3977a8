-- inputs: traffic
-- Log rows replace archive rows of the same position; those from over 7 days before the last log date, per hour.
WITH merged AS (
  SELECT sensor_id, vehicle_count, average_speed, congestion_level, "timestamp" FROM traffic
  UNION ALL
  SELECT sensor_id, vehicle_count, average_speed, congestion_level, "timestamp" FROM traffic_archive a
  WHERE NOT EXISTS (SELECT 1 FROM traffic t WHERE t.partition = a.partition AND t."offset" = a."offset")
), timed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
    THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS event_time FROM merged
)
SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings, avg(vehicle_count) AS avg_vehicle_count,
  max(vehicle_count) AS max_vehicle_count, avg(average_speed) AS avg_speed, count(*) FILTER (WHERE congestion_level = 'high') AS high_congestion_count
FROM timed WHERE event_time < (SELECT CAST(max(log_time) AS DATE) - 7 FROM traffic)
GROUP BY 1, 2
