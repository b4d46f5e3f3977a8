-- inputs: traffic, weather, energy, mixed
-- Rush hour (7-9, 17-19) and daytime (6-22) by UTC event hour.
SELECT topic, partition, "offset", event_time,
  hour(event_time) IN (7, 8, 9, 17, 18, 19) AS rush_hour,
  hour(event_time) BETWEEN 6 AND 22 AS daytime
FROM mixed
