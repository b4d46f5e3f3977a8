-- inputs: energy
-- Per energy sensor, UTC date and daytime flag (hours 6-22): mean and peak power.
SELECT sensor_id, CAST(event_time AS DATE) AS event_date, hour(event_time) BETWEEN 6 AND 22 AS daytime,
  count(*) AS readings, avg(power_consumption) AS avg_power, max(power_consumption) AS peak_power
FROM energy_readings
WHERE event_time IS NOT NULL
GROUP BY ALL
