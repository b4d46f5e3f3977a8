-- Energy log decoded under the energy schema, one row per log position.
-- A field is kept only when its JSON type matches the schema; values that
-- are not JSON objects give all-null fields. event_time is the timestamp
-- text when it is yyyy-MM-ddTHH:mm:ss with 0-6 fraction digits, read as UTC.
energy AS (
  SELECT topic, partition, "offset", log_time, is_object,
    CASE WHEN json_type(j, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_id') END AS sensor_id,
    CASE WHEN json_type(j, '$.sensor_type') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_type') END AS sensor_type,
    CASE WHEN json_type(j, '$.power_consumption') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.power_consumption') AS DOUBLE) END AS power_consumption,
    CASE WHEN json_type(j, '$.voltage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.voltage') AS DOUBLE) END AS voltage,
    CASE WHEN json_type(j, '$.current') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.current') AS DOUBLE) END AS current,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(j, '$.location') = 'OBJECT' THEN {
      'latitude': CASE WHEN json_type(j, '$.location.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN CAST(json_extract_string(j, '$.location.latitude') AS DOUBLE) END,
      'longitude': CASE WHEN json_type(j, '$.location.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        THEN CAST(json_extract_string(j, '$.location.longitude') AS DOUBLE) END} END AS location
  FROM (
    SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS log_time,
      CASE WHEN json_valid(txt) THEN (CASE WHEN json_type(txt) = 'OBJECT' THEN txt END) END AS j,
      coalesce(json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) AS is_object
    FROM (SELECT DISTINCT ON (topic, partition, "offset") *, decode(value) AS txt FROM energy_log)
  )
),
energy_readings AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
    THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS event_time
  FROM energy
)
