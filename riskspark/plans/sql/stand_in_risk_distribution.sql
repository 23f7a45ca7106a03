-- Rows and percentage per risk band of the score 1 - EXT_SOURCE_2 (Low < 0.3 <= Medium < 0.7 <= High).
WITH s AS (
  SELECT CASE WHEN 1.0 - EXT_SOURCE_2 < 0.3 THEN 'Low' WHEN 1.0 - EXT_SOURCE_2 < 0.7 THEN 'Medium' ELSE 'High' END AS risk
  FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2) AND TARGET IN (0, 1)
)
SELECT risk, CAST(count(*) AS BIGINT) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM s GROUP BY risk
