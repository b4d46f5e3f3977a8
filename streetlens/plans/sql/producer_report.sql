-- inputs: lines
-- What becomes of every generator line when all deliveries succeed.
SELECT CASE WHEN topic IS NULL THEN 'rejected' ELSE 'sent' END AS outcome, topic, reason, count(*) AS records
FROM routed GROUP BY ALL
