-- inputs: envelopes
-- Per topic partition: offset range, distinct offsets, gaps and replays.
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
  count(DISTINCT "offset") AS positions,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  count(*) - count(DISTINCT "offset") AS replayed,
  min(log_time) AS first_log_time, max(log_time) AS last_log_time
FROM envelopes
GROUP BY topic, partition
