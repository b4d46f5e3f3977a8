-- inputs: traffic, arrivals
-- Cumulative rule hits at the end of each full window.
WITH per_window AS (
  SELECT window_id,
    count(*) FILTER (WHERE congestion_level = 'high' AND average_speed < 25) AS s,
    count(*) FILTER (WHERE vehicle_count > 120) AS h,
    count(*) FILTER (WHERE average_speed < 15 OR average_speed > 120) AS a
  FROM full_arrivals GROUP BY window_id
)
SELECT window_id,
  CAST(sum(s) OVER w AS BIGINT) AS severe_congestion_total,
  CAST(sum(h) OVER w AS BIGINT) AS high_volume_total,
  CAST(sum(a) OVER w AS BIGINT) AS speed_anomaly_total,
  CAST((window_id + 1) * 100 AS BIGINT) AS total_processed
FROM per_window
WINDOW w AS (ORDER BY window_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
