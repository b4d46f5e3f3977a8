-- inputs: traffic
-- Per event date: archive rows, loaded rows, whether replaced, final rows.
WITH archive_dates AS (
  SELECT CAST(CASE WHEN regexp_full_match("timestamp",
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
    THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS DATE) AS d
  FROM traffic_archive
), ac AS (SELECT d, count(*) AS c FROM archive_dates GROUP BY d),
nc AS (SELECT CAST(event_time AS DATE) AS d, count(*) AS c FROM traffic_readings GROUP BY 1)
SELECT coalesce(ac.d, nc.d) AS event_date, coalesce(ac.c, 0) AS archive_rows, coalesce(nc.c, 0) AS loaded_rows,
  nc.c IS NOT NULL AS replaced, CASE WHEN nc.c IS NOT NULL THEN nc.c ELSE ac.c END AS final_rows
FROM ac FULL JOIN nc ON ac.d IS NOT DISTINCT FROM nc.d
