-- inputs: lines
SELECT line_no, reason, CASE WHEN reason = 'unknown_type' THEN sensor_type END AS sensor_type, line
FROM routed WHERE topic IS NULL
