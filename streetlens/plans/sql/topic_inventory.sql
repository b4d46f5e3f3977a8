-- inputs: envelopes
-- Topics present, with distinct partitions and distinct positions.
WITH per_topic AS (
  SELECT topic, count(DISTINCT partition) AS partitions, count(DISTINCT (partition, "offset")) AS records
  FROM envelopes GROUP BY topic
)
SELECT topic, partitions, records, count(*) OVER () AS topic_count FROM per_topic
