-- Messages after the last archived offset of their partition, counted per partition.
WITH stored AS (
  SELECT partition, max("offset") AS stored_through FROM traffic_archive GROUP BY partition
), loaded AS (
  SELECT l.partition, count(DISTINCT l."offset") AS loaded, max(l."offset") AS loaded_end
  FROM traffic_log l LEFT JOIN stored s USING (partition) WHERE s.stored_through IS NULL OR l."offset" > s.stored_through GROUP BY l.partition
)
SELECT partition, stored_through, coalesce(loaded, 0) AS loaded, coalesce(loaded_end, stored_through) AS new_end
FROM stored FULL JOIN loaded USING (partition)
