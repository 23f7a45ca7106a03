-- Precision, recall, F1 and support per class at the 0.5 cut of 1 - EXT_SOURCE_2, accuracy, macro and weighted means.
WITH s AS (
  SELECT TARGET AS actual, CASE WHEN 1.0 - EXT_SOURCE_2 > 0.5 THEN 1 ELSE 0 END AS predicted FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2) AND TARGET IN (0, 1)
), c AS (
  SELECT count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS c00, count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS c01,
         count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS c10, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS c11
  FROM s
), k AS (
  SELECT '0' AS label, c00 AS tp, c00 + c10 AS pred, c00 + c01 AS support FROM c
  UNION ALL SELECT '1', c11, c01 + c11, c10 + c11 FROM c
), m AS (
  SELECT label, support,
         CASE WHEN pred > 0 THEN tp / CAST(pred AS DOUBLE) ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / CAST(support AS DOUBLE) ELSE 0.0 END AS recall
  FROM k
), f AS (
  SELECT label, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1_score,
         CAST(support AS BIGINT) AS support
  FROM m
)
SELECT label, precision, recall, f1_score, support FROM f
UNION ALL
SELECT 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CASE WHEN c00 + c01 + c10 + c11 > 0 THEN (c00 + c11) / CAST(c00 + c01 + c10 + c11 AS DOUBLE) ELSE 0.0 END,
       CAST(c00 + c01 + c10 + c11 AS BIGINT) FROM c
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), CAST(sum(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) ELSE 0.0 END,
       CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) ELSE 0.0 END,
       CASE WHEN sum(support) > 0 THEN sum(f1_score * support) / sum(support) ELSE 0.0 END,
       CAST(sum(support) AS BIGINT) FROM f
