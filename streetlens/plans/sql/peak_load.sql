-- inputs: energy
-- Total power at every moment at which a hold begins: all holds of the date are
-- compared with it. Holds are cut at midnight.
WITH holds AS (
  SELECT sensor_id, power_consumption AS power, event_time AS since,
    lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time, partition, "offset") AS until
  FROM energy_readings WHERE event_time IS NOT NULL AND power_consumption IS NOT NULL AND sensor_id <> ''
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', since), date_trunc('day', until - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
  FROM holds WHERE until > since
), parts AS (
  SELECT day, sensor_id, power, greatest(since, day) AS since, least(until, day + INTERVAL 1 DAY) AS until FROM days
), loads AS (
  SELECT m.day, m.since AS moment, sum(p.power) AS load, count(*) AS sensors
  FROM (SELECT DISTINCT day, since FROM parts) m JOIN parts p ON p.day = m.day AND p.since <= m.since AND m.since < p.until
  GROUP BY 1, 2
), high AS (
  SELECT *, max(load) OVER (PARTITION BY day) AS peak FROM loads
), used AS (
  SELECT day, sum(power * (epoch_us(until) - epoch_us(since))) / 3.6e12 AS energy_kwh FROM parts GROUP BY day
)
SELECT CAST(day AS DATE) AS usage_date, max(peak) AS peak_power, min(moment) AS peak_at, arg_min(sensors, moment) AS sensors, any_value(energy_kwh) AS energy_kwh
FROM high JOIN used USING (day) WHERE peak - load < 0.001 GROUP BY day
