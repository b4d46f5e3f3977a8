-- inputs: traffic, weather, energy, mixed
-- Ids whose upper-cased, trimmed, ASCII form is shared with another id.
WITH per_id AS (
  SELECT topic, sensor_id, count(*) AS readings,
    upper(trim(translate(sensor_id,
      '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ＿',
      '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_'))) AS canonical_id
  FROM mixed WHERE sensor_id IS NOT NULL GROUP BY topic, sensor_id
)
SELECT topic, canonical_id, sensor_id, readings, variants
FROM (SELECT *, count(*) OVER (PARTITION BY topic, canonical_id) AS variants FROM per_id)
WHERE variants > 1
