-- Actual versus predicted default (score 1 - EXT_SOURCE_2 above 0.5) on a full 2 x 2 grid.
WITH s AS (
  SELECT CAST(TARGET AS INTEGER) AS actual, CASE WHEN 1.0 - EXT_SOURCE_2 > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2) AND TARGET IN (0, 1)
), grid AS (
  SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) t(a), (VALUES (0), (1)) u(p)
), cells AS (
  SELECT g.actual, g.predicted, CAST(count(s.actual) AS BIGINT) AS count
  FROM grid g LEFT JOIN s ON s.actual = g.actual AND s.predicted = g.predicted
  GROUP BY g.actual, g.predicted
)
SELECT CAST(actual AS INTEGER) AS actual, CAST(predicted AS INTEGER) AS predicted, count,
       coalesce(count / nullif(CAST(sum(count) OVER (PARTITION BY actual) AS DOUBLE), 0), 0.0) AS share_of_actual
FROM cells
