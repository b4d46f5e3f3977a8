-- inputs: traffic, weather, energy, violations
SELECT topic, partition, "offset", sensor_id, metric, value, low, high FROM violations
