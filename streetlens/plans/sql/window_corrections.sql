-- inputs: traffic, arrivals
-- 1-minute windows over all readings against those over the readings in time: a
-- reading is late when its window ends at or before the largest earlier event time minus 5 seconds.
WITH marked AS (
  SELECT *, time_bucket(INTERVAL '1 minute', event_time) AS window_start,
    max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL '5 seconds' AS watermark
  FROM arrivals
), judged AS (
  SELECT *, coalesce(window_start + INTERVAL '1 minute' <= watermark, false) AS late FROM marked WHERE event_time IS NOT NULL
), both_ways AS (
  SELECT sensor_id, window_start, count(*) FILTER (WHERE late) AS late_readings,
    avg(vehicle_count) AS avg_vehicle_count, avg(vehicle_count) FILTER (WHERE NOT late) AS in_time_vehicles,
    avg(average_speed) AS avg_speed, avg(average_speed) FILTER (WHERE NOT late) AS in_time_speed,
    count(*) FILTER (WHERE congestion_level = 'high') AS high_congestion_count,
    count(*) FILTER (WHERE congestion_level = 'high' AND NOT late) AS in_time_high
  FROM judged GROUP BY sensor_id, window_start
)
SELECT sensor_id, window_start, CASE WHEN in_time_high = 0 THEN 'missed' ELSE 'changed' END AS status, late_readings,
  avg_vehicle_count, CASE WHEN in_time_high > 0 THEN in_time_vehicles END AS streamed_avg_vehicle_count,
  avg_speed, CASE WHEN in_time_high > 0 THEN in_time_speed END AS streamed_avg_speed,
  high_congestion_count, CASE WHEN in_time_high > 0 THEN in_time_high END AS streamed_high_congestion_count
FROM both_ways
WHERE high_congestion_count > 0 AND (in_time_high <> high_congestion_count
  OR (avg_vehicle_count IS NULL) <> (in_time_vehicles IS NULL) OR abs(avg_vehicle_count - in_time_vehicles) > 1e-9 * avg_vehicle_count
  OR (avg_speed IS NULL) <> (in_time_speed IS NULL) OR abs(avg_speed - in_time_speed) > 1e-9 * avg_speed)
