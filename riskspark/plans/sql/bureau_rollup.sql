-- Per-applicant bureau features over cleaned bureau credits (missing amounts 0, day counts truncated).
WITH b AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE,
         coalesce(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END, 0.0) AS AMT_CREDIT_SUM,
         coalesce(CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END, 0.0) AS AMT_CREDIT_MAX_OVERDUE,
         coalesce(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END, 0.0) AS AMT_CREDIT_SUM_DEBT,
         coalesce(CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END, 0.0) AS AMT_CREDIT_SUM_LIMIT,
         CAST(trunc(coalesce(CAST(DAYS_CREDIT AS DOUBLE), 0.0)) AS BIGINT) AS DAYS_CREDIT,
         CAST(trunc(coalesce(CAST(CREDIT_DAY_OVERDUE AS DOUBLE), 0.0)) AS BIGINT) AS CREDIT_DAY_OVERDUE,
         CAST(trunc(coalesce(CAST(CNT_CREDIT_PROLONG AS DOUBLE), 0.0)) AS BIGINT) AS CNT_CREDIT_PROLONG
  FROM bureau
)
SELECT SK_ID_CURR,
       CAST(count(SK_ID_BUREAU) AS BIGINT) AS bureau_credit_count,
       avg(AMT_CREDIT_SUM) AS bureau_avg_credit_amount,
       sum(AMT_CREDIT_SUM) AS bureau_sum_AMT_CREDIT_SUM,
       max(AMT_CREDIT_SUM) AS bureau_max_AMT_CREDIT_SUM,
       max(AMT_CREDIT_MAX_OVERDUE) AS bureau_max_overdue_amount,
       sum(AMT_CREDIT_MAX_OVERDUE) AS bureau_sum_AMT_CREDIT_MAX_OVERDUE,
       sum(AMT_CREDIT_SUM_DEBT) AS bureau_total_debt,
       avg(AMT_CREDIT_SUM_DEBT) AS bureau_mean_AMT_CREDIT_SUM_DEBT,
       sum(AMT_CREDIT_SUM_LIMIT) AS bureau_sum_AMT_CREDIT_SUM_LIMIT,
       avg(AMT_CREDIT_SUM_LIMIT) AS bureau_mean_AMT_CREDIT_SUM_LIMIT,
       avg(DAYS_CREDIT) AS bureau_avg_days_credit,
       CAST(max(CREDIT_DAY_OVERDUE) AS BIGINT) AS bureau_max_CREDIT_DAY_OVERDUE,
       avg(CREDIT_DAY_OVERDUE) AS bureau_mean_CREDIT_DAY_OVERDUE,
       CAST(sum(CNT_CREDIT_PROLONG) AS BIGINT) AS bureau_sum_CNT_CREDIT_PROLONG,
       avg(CNT_CREDIT_PROLONG) AS bureau_mean_CNT_CREDIT_PROLONG,
       coalesce(sum(AMT_CREDIT_SUM_DEBT) / nullif(sum(AMT_CREDIT_SUM_LIMIT), 0), 0.0) AS bureau_credit_utilization_ratio,
       CAST(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BIGINT) AS bureau_active_credit_count,
       CAST(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS BIGINT) AS bureau_closed_credit_count
FROM b
GROUP BY SK_ID_CURR
