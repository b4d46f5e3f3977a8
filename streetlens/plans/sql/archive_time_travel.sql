-- inputs: traffic
-- Every version holds the stored archive and all log dates up to its own.
WITH added AS (
  SELECT NULL::DATE AS log_date, partition, "offset", sensor_id, "timestamp" FROM traffic_archive
  UNION ALL
  SELECT CAST(log_time AS DATE), partition, "offset", sensor_id, "timestamp" FROM traffic t
  WHERE NOT EXISTS (SELECT 1 FROM traffic_archive a WHERE a.partition = t.partition AND a."offset" = t."offset")
), timed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
    THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS event_time FROM added
), versions AS (
  SELECT 0 AS version, NULL::DATE AS log_date UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY log_date) AS INTEGER), log_date FROM (SELECT DISTINCT CAST(log_time AS DATE) AS log_date FROM traffic)
)
SELECT version, v.log_date, count("offset") FILTER (WHERE t.log_date IS NOT DISTINCT FROM v.log_date) AS added,
  count("offset") AS records, count(DISTINCT sensor_id) AS sensors, max(event_time) AS newest_event
FROM versions v LEFT JOIN timed t ON t.log_date IS NULL OR t.log_date <= v.log_date
GROUP BY version, v.log_date
