-- Per risk band of 1 - EXT_SOURCE_2: rows, defaults, default rate, mean score and share of all defaults.
WITH s AS (
  SELECT TARGET AS label, 1.0 - EXT_SOURCE_2 AS score,
         CASE WHEN 1.0 - EXT_SOURCE_2 < 0.3 THEN 'Low' WHEN 1.0 - EXT_SOURCE_2 < 0.7 THEN 'Medium' ELSE 'High' END AS risk
  FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2) AND TARGET IN (0, 1)
), b AS (
  SELECT risk, count(*) AS count, count(*) FILTER (WHERE label = 1) AS defaults, avg(score) AS mean_probability
  FROM s GROUP BY risk
)
SELECT risk, CAST(count AS BIGINT) AS count, CAST(defaults AS BIGINT) AS defaults,
       defaults / CAST(count AS DOUBLE) AS default_rate, mean_probability,
       coalesce(defaults / nullif(CAST(sum(defaults) OVER () AS DOUBLE), 0), 0.0) AS share_of_defaults
FROM b
