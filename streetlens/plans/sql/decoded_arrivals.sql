-- Traffic positions numbered by arrival (log time, partition, offset), with
-- their 100-message count window; total is the number of all messages.
arrivals AS (
  SELECT *, (seq - 1) // 100 AS window_id, count(*) OVER () AS total
  FROM (SELECT *, row_number() OVER (ORDER BY log_time, partition, "offset") AS seq FROM traffic_readings)
),
full_arrivals AS (
  SELECT * FROM arrivals WHERE window_id < total // 100
)
