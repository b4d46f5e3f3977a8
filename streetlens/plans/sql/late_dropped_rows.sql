-- inputs: traffic, arrivals
-- Rows whose 1-minute window ends at or before the watermark: the largest
-- event time among earlier messages minus 5 seconds.
WITH marked AS (
  SELECT partition, "offset", sensor_id, event_time,
    time_bucket(INTERVAL '1 minute', event_time) + INTERVAL '1 minute' AS window_end,
    max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL '5 seconds' AS watermark
  FROM arrivals
)
SELECT * FROM marked WHERE event_time IS NOT NULL AND window_end <= watermark
