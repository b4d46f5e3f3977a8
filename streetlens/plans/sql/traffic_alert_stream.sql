-- inputs: traffic
-- One nested alert per position breaking a rule, rules in order.
WITH a AS (
  SELECT partition, "offset", sensor_id, "timestamp", location,
    {'vehicle_count': vehicle_count, 'average_speed': average_speed, 'congestion_level': congestion_level} AS metrics,
    list_filter([
      CASE WHEN congestion_level = 'high' AND average_speed < 25 THEN
        {'type': 'severe_congestion', 'severity': 'high',
         'reason': 'Speed ' || CAST(average_speed AS VARCHAR) || ' km/h with high congestion'} END,
      CASE WHEN vehicle_count > 120 THEN
        {'type': 'high_volume', 'severity': 'medium', 'reason': CAST(vehicle_count AS VARCHAR) || ' vehicles detected'} END,
      CASE WHEN average_speed < 15 OR average_speed > 120 THEN
        {'type': 'speed_anomaly', 'severity': 'medium', 'reason': 'Unusual speed: ' || CAST(average_speed AS VARCHAR) || ' km/h'} END
    ], lambda x: x IS NOT NULL) AS anomalies
  FROM traffic
)
SELECT * FROM a WHERE len(anomalies) > 0
