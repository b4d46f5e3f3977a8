-- inputs: traffic, weather, energy, mixed
-- Per sensor id and topic: readings, first/last event time, newest location.
SELECT sensor_id, replace(topic, '-sensors', '') AS sensor_type, count(*) AS readings,
  min(event_time) AS first_seen, max(event_time) AS last_seen,
  arg_max(latitude, {'t': event_time IS NOT NULL, 'e': coalesce(event_time, TIMESTAMP '1970-01-01'),
                     'l': log_time, 'p': partition, 'o': "offset"})
    FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude,
  arg_max(longitude, {'t': event_time IS NOT NULL, 'e': coalesce(event_time, TIMESTAMP '1970-01-01'),
                      'l': log_time, 'p': partition, 'o': "offset"})
    FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
FROM mixed
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, topic
