-- The five smallest applicant keys per band of 1 - EXT_SOURCE_2, marked correct when the 0.5 cut matches TARGET.
WITH s AS (
  SELECT DISTINCT SK_ID_CURR, TARGET AS label, 1.0 - EXT_SOURCE_2 AS probability FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2) AND TARGET IN (0, 1)
), b AS (
  SELECT *, CASE WHEN probability < 0.3 THEN 'Low' WHEN probability < 0.7 THEN 'Medium' ELSE 'High' END AS risk FROM s
), r AS (
  SELECT *, row_number() OVER (PARTITION BY risk ORDER BY SK_ID_CURR) AS n FROM b
)
SELECT risk, SK_ID_CURR, probability, CAST(label AS TINYINT) AS actual, (probability > 0.5) = (label = 1) AS correct
FROM r WHERE n <= 5
