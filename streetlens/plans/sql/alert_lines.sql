-- inputs: traffic
-- One line per broken rule, numbered in rule order within the reading.
WITH hits AS (
  SELECT partition, "offset", 1 AS rule_order,
    '[HIGH] severe_congestion: Speed ' || CAST(average_speed AS VARCHAR) || ' km/h with high congestion' AS line
  FROM traffic WHERE congestion_level = 'high' AND average_speed < 25
  UNION ALL
  SELECT partition, "offset", 2, '[MEDIUM] high_volume: ' || CAST(vehicle_count AS VARCHAR) || ' vehicles detected'
  FROM traffic WHERE vehicle_count > 120
  UNION ALL
  SELECT partition, "offset", 3, '[MEDIUM] speed_anomaly: Unusual speed: ' || CAST(average_speed AS VARCHAR) || ' km/h'
  FROM traffic WHERE average_speed < 15 OR average_speed > 120
)
SELECT partition, "offset",
  CAST(row_number() OVER (PARTITION BY partition, "offset" ORDER BY rule_order) AS INTEGER) AS rule_no,
  line
FROM hits
