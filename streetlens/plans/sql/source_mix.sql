-- inputs: weather, observations, enriched
-- Observed versus simulated rows; no row for empty input.
SELECT count(*) FILTER (WHERE source = 'observed') AS observed,
  count(*) FILTER (WHERE source = 'simulated') AS simulated,
  count(*) FILTER (WHERE source = 'observed') * 100.0 / count(*) AS observed_pct,
  count(*) FILTER (WHERE source = 'simulated') * 100.0 / count(*) AS simulated_pct
FROM enriched
HAVING count(*) > 0
