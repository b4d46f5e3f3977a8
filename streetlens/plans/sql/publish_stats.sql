-- inputs: lines
SELECT topic, count(*) AS sent, NULL::BIGINT AS rejected, NULL::BIGINT AS failed
FROM routed WHERE topic IS NOT NULL GROUP BY topic
UNION ALL
SELECT NULL, count(*) FILTER (WHERE topic IS NOT NULL), count(*) FILTER (WHERE topic IS NULL), 0 FROM routed
