-- inputs: traffic, weather, energy, mixed
-- Per topic: distinct sensors, positions, event-time span and rate.
WITH per_topic AS (
  SELECT topic, count(DISTINCT sensor_id) AS sensors, count(*) AS records,
    min(event_time) AS first_event, max(event_time) AS last_event
  FROM mixed GROUP BY topic
)
SELECT topic, sensors, records, first_event, last_event,
  (epoch_us(last_event) - epoch_us(first_event)) / 1e6 AS elapsed_seconds,
  CASE WHEN epoch_us(last_event) > epoch_us(first_event)
       THEN records / ((epoch_us(last_event) - epoch_us(first_event)) / 1e6) END AS records_per_second
FROM per_topic
