-- Stored provider responses flattened to observations: one row per fetch id
-- whose payload is a JSON object with numbers at main.temp, main.humidity,
-- main.pressure and wind.speed; cells are coordinates rounded to 2 decimals
-- (decimal rounding, halves away from zero).
observations AS (
  SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at, latitude, longitude,
    CAST(round(CAST(latitude AS DECIMAL(18, 6)), 2) AS DOUBLE) AS cell_latitude,
    CAST(round(CAST(longitude AS DECIMAL(18, 6)), 2) AS DOUBLE) AS cell_longitude,
    CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) AS temperature,
    CAST(json_extract_string(j, '$.main.humidity') AS DOUBLE) AS humidity,
    CAST(json_extract_string(j, '$.main.pressure') AS DOUBLE) AS pressure,
    CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE) AS wind_speed
  FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN (CASE WHEN json_type(payload) = 'OBJECT' THEN payload END) END AS j
    FROM (SELECT DISTINCT ON (fetch_id) * FROM weather_fetches)
  )
  WHERE json_type(j, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.main.pressure') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
