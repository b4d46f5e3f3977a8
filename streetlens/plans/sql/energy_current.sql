-- inputs: energy
-- Current derived from power over 230 V, rounded to 2 places by the quotient's
-- exact binary value (as a whole number of 2^-80), halves to even; compared
-- with the reported one.
WITH q AS (
  SELECT *, CAST(power_consumption / 230 * power(2.0, 80) AS HUGEINT) * 100 AS n, CAST(power(2.0, 80) AS HUGEINT) AS one
  FROM energy WHERE power_consumption IS NOT NULL
), d AS (
  SELECT partition, "offset", sensor_id, power_consumption, current,
    CAST(n // one + CASE WHEN 2 * (n % one) > one OR (2 * (n % one) = one AND n // one % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
      AS derived_current
  FROM q
)
SELECT *, CASE WHEN current IS NOT NULL THEN abs(current - derived_current) < 0.005 END AS consistent FROM d
