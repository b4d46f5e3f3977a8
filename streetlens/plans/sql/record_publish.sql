-- inputs: lines
SELECT line_no, topic, encode(nullif(sensor_id, '')) AS key, encode(line) AS value
FROM routed WHERE topic IS NOT NULL
