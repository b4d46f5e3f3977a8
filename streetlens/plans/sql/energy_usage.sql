-- inputs: energy
-- Power over time per sensor and UTC date: every reading holds until the
-- sensor's next one, and holds are cut at midnight.
WITH holds AS (
  SELECT sensor_id, power_consumption, event_time AS since,
    lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time, partition, "offset") AS until
  FROM energy_readings WHERE event_time IS NOT NULL AND power_consumption IS NOT NULL AND sensor_id <> ''
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', since), date_trunc('day', until), INTERVAL 1 DAY)) AS day FROM holds WHERE until > since
), parts AS (
  SELECT sensor_id, CAST(day AS DATE) AS usage_date, power_consumption,
    epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(since, day)) AS held
  FROM days
)
SELECT sensor_id, usage_date, sum(power_consumption * held) / 3.6e12 AS energy_kwh, sum(held) / 3.6e9 AS metered_hours
FROM parts GROUP BY 1, 2 HAVING sum(held) > 0
