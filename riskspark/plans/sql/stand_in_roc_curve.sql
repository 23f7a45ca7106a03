-- ROC points of 1 - EXT_SOURCE_2 against TARGET: one per distinct score, descending, collinear interior points dropped.
WITH s AS (
  SELECT TARGET AS label, 1.0 - EXT_SOURCE_2 AS score FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2) AND TARGET IN (0, 1)
), c AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY score
), totals AS (
  SELECT CAST(sum(pos) AS DOUBLE) AS P, CAST(sum(neg) AS DOUBLE) AS N, count(*) AS last FROM c
), r AS (
  SELECT score,
         sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         row_number() OVER (ORDER BY score DESC) AS i
  FROM c
), k AS (
  SELECT *, lag(fp) OVER (ORDER BY i) AS fpp, lead(fp) OVER (ORDER BY i) AS fpn,
         lag(tp) OVER (ORDER BY i) AS tpp, lead(tp) OVER (ORDER BY i) AS tpn
  FROM r
), pts AS (
  SELECT 0 AS i, CAST('inf' AS DOUBLE) AS score, 0 AS fp, 0 AS tp
  UNION ALL
  SELECT k.i, k.score, k.fp, k.tp FROM k, totals
  WHERE k.i = 1 OR k.i = totals.last OR k.fpn - 2 * k.fp + k.fpp <> 0 OR k.tpn - 2 * k.tp + k.tpp <> 0
)
SELECT CAST(row_number() OVER (ORDER BY pts.i) - 1 AS BIGINT) AS point_order, pts.score AS threshold,
       CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM pts, totals
