-- inputs: traffic
-- Runs of a sensor's readings that break one rule, over all its readings in order.
WITH flagged AS (
  SELECT *, unnest([
      {'rule': 'severe_congestion', 'broken': coalesce(congestion_level = 'high' AND average_speed < 25, false)},
      {'rule': 'high_volume', 'broken': coalesce(vehicle_count > 120, false)},
      {'rule': 'speed_anomaly', 'broken': coalesce(average_speed < 15 OR average_speed > 120, false)}], recursive := true)
  FROM traffic_readings WHERE event_time IS NOT NULL AND sensor_id IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER w AS n, lead(event_time) OVER w AS next_time,
    row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, rule, broken ORDER BY event_time, log_time, partition, "offset") AS run
  FROM flagged WINDOW w AS (PARTITION BY sensor_id, rule ORDER BY event_time, log_time, partition, "offset")
)
SELECT rule, arg_min(partition, n) AS partition, arg_min("offset", n) AS "offset", sensor_id,
  min(event_time) AS started_at, max(event_time) AS last_seen_at, count(*) AS readings,
  max(next_time) FILTER (WHERE n = last_n) AS resolved_at, resolved_at IS NULL AS active
FROM (SELECT *, max(n) OVER (PARTITION BY sensor_id, rule, run, broken) AS last_n FROM ordered WHERE broken)
GROUP BY sensor_id, rule, run
