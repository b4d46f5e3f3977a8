-- inputs: traffic
-- Per sensor and UTC event date: all readings and 'high' readings, keeping
-- pairs with at least one 'high' reading.
SELECT sensor_id, CAST(event_time AS DATE) AS event_date,
  count(*) AS readings,
  count(*) FILTER (WHERE congestion_level = 'high') AS high_congestion_count
FROM traffic_readings
WHERE event_time IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (WHERE congestion_level = 'high') > 0
