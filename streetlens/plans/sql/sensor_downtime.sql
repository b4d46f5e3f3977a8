-- inputs: traffic, weather, energy, mixed
-- Gaps of more than 30 minutes between a sensor's consecutive readings.
WITH ordered AS (
  SELECT topic, sensor_id,
    lag(event_time) OVER (PARTITION BY topic, sensor_id ORDER BY event_time) AS gap_start,
    event_time AS gap_end
  FROM mixed
  WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND event_time IS NOT NULL
)
SELECT topic, sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM ordered
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 1800
