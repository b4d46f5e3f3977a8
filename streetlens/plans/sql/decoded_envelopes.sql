-- Stored rows of all three logs, copies included.
envelopes AS (
  SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS log_time FROM traffic_log
  UNION ALL SELECT topic, partition, "offset", timezone('UTC', "timestamp") FROM weather_log
  UNION ALL SELECT topic, partition, "offset", timezone('UTC', "timestamp") FROM energy_log
)
