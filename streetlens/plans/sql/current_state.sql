-- inputs: traffic
-- Newest reading per non-null sensor id with its broken rules, in order.
WITH newest AS (
  SELECT sensor_id,
    arg_max({'event_time': event_time, 'vehicle_count': vehicle_count, 'average_speed': average_speed,
             'congestion_level': congestion_level, 'latitude': location.latitude, 'longitude': location.longitude},
            {'e': event_time, 'l': log_time, 'p': partition, 'o': "offset"}) AS r
  FROM traffic_readings
  WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY sensor_id
)
SELECT sensor_id, r.event_time, r.vehicle_count, r.average_speed, r.congestion_level, r.latitude, r.longitude,
  list_filter([
    CASE WHEN r.congestion_level = 'high' AND r.average_speed < 25 THEN
      {'type': 'severe_congestion', 'severity': 'high',
       'reason': 'Speed ' || CAST(r.average_speed AS VARCHAR) || ' km/h with high congestion'} END,
    CASE WHEN r.vehicle_count > 120 THEN
      {'type': 'high_volume', 'severity': 'medium', 'reason': CAST(r.vehicle_count AS VARCHAR) || ' vehicles detected'} END,
    CASE WHEN r.average_speed < 15 OR r.average_speed > 120 THEN
      {'type': 'speed_anomaly', 'severity': 'medium', 'reason': 'Unusual speed: ' || CAST(r.average_speed AS VARCHAR) || ' km/h'} END
  ], lambda x: x IS NOT NULL) AS anomalies
FROM newest
