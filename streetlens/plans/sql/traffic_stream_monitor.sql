-- inputs: traffic, arrivals
-- Per full 100-message window: five busiest sensors (total vehicles, ties by
-- earlier first message) with cumulative rule hits at the window's end.
WITH stats AS (
  SELECT window_id, sensor_id, count(*) AS messages,
    CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS total_vehicles,
    coalesce(sum(average_speed), 0.0) AS total_speed,
    count(*) FILTER (WHERE congestion_level = 'high') AS high_congestion_count,
    min(seq) AS first_seq
  FROM full_arrivals GROUP BY window_id, sensor_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY total_vehicles DESC, first_seq) AS rank FROM stats
), per_window AS (
  SELECT window_id,
    count(*) FILTER (WHERE congestion_level = 'high' AND average_speed < 25) AS s,
    count(*) FILTER (WHERE vehicle_count > 120) AS h,
    count(*) FILTER (WHERE average_speed < 15 OR average_speed > 120) AS a
  FROM full_arrivals GROUP BY window_id
), totals AS (
  SELECT window_id,
    sum(s) OVER w AS severe_congestion_total, sum(h) OVER w AS high_volume_total, sum(a) OVER w AS speed_anomaly_total
  FROM per_window WINDOW w AS (ORDER BY window_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.window_id, CAST(r.rank AS INTEGER) AS rank, r.sensor_id, r.total_vehicles,
  r.total_vehicles / r.messages AS avg_vehicles, r.total_speed / r.messages AS avg_speed, r.high_congestion_count,
  CAST(t.severe_congestion_total AS BIGINT) AS severe_congestion_total,
  CAST(t.high_volume_total AS BIGINT) AS high_volume_total,
  CAST(t.speed_anomaly_total AS BIGINT) AS speed_anomaly_total,
  CAST((r.window_id + 1) * 100 AS BIGINT) AS total_processed
FROM ranked r JOIN totals t USING (window_id)
WHERE r.rank <= 5
