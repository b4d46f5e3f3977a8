-- inputs: weather, observations, enriched
SELECT * FROM enriched
