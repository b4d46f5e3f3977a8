-- inputs: weather, observations, polls
-- Readings of each cell and hour that had an observation under 600 s old, and
-- the seconds of the hour that had one. An observation serves for 600 s or
-- until the next one, so its pieces do not overlap.
WITH obs AS (
  SELECT 'fetches' AS feed, cell_latitude, cell_longitude, fetched_at FROM observations
  UNION ALL SELECT 'polls', cell_latitude, cell_longitude, fetched_at FROM polled
), pieces AS (
  SELECT feed, cell_latitude, cell_longitude, fetched_at AS since, least(fetched_at + INTERVAL 600 SECOND,
    coalesce(lead(fetched_at) OVER (PARTITION BY feed, cell_latitude, cell_longitude ORDER BY fetched_at), TIMESTAMP '9999-01-01')) AS until
  FROM obs
), hourly AS (
  SELECT *, unnest([date_trunc('hour', since), date_trunc('hour', since) + INTERVAL 1 HOUR]) AS hour_start FROM pieces
), covered AS (
  SELECT feed, cell_latitude, cell_longitude, hour_start,
    sum(greatest(epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)), 0)) / 1e6 AS seconds
  FROM hourly GROUP BY ALL
), readings AS (
  SELECT f.feed, date_trunc('hour', event_time) AS hour_start, event_time,
    CAST(round(CAST(location.latitude AS DECIMAL(18, 6)), 2) AS DOUBLE) AS cell_latitude,
    CAST(round(CAST(location.longitude AS DECIMAL(18, 6)), 2) AS DOUBLE) AS cell_longitude
  FROM weather_readings CROSS JOIN (VALUES ('fetches'), ('polls')) f(feed)
  WHERE event_time IS NOT NULL AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL
), counted AS (
  SELECT feed, cell_latitude, cell_longitude, hour_start, count(*) AS readings, count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM obs o WHERE o.feed = r.feed AND o.cell_latitude = r.cell_latitude AND o.cell_longitude = r.cell_longitude
        AND o.fetched_at <= r.event_time AND r.event_time < o.fetched_at + INTERVAL 600 SECOND)) AS observed
  FROM readings r GROUP BY ALL
)
SELECT feed, cell_latitude, cell_longitude, hour_start, readings, observed, coalesce(seconds, 0) AS covered_seconds,
  coalesce(seconds, 0) > 0 AS available
FROM counted LEFT JOIN covered USING (feed, cell_latitude, cell_longitude, hour_start)
