-- Per-applicant earlier-application features; amounts and payment counts are median-filled first.
WITH raw AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
         CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
         CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS AMT_APPLICATION,
         CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
         CASE WHEN isnan(CAST(CNT_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_PAYMENT AS DOUBLE) END AS CNT_PAYMENT,
         CAST(DAYS_DECISION AS DOUBLE) AS DAYS_DECISION
  FROM previous_application
), med AS (
  SELECT coalesce(median(AMT_CREDIT), 0.0) AS m_credit, coalesce(median(AMT_ANNUITY), 0.0) AS m_annuity,
         coalesce(median(AMT_APPLICATION), 0.0) AS m_application, coalesce(median(AMT_GOODS_PRICE), 0.0) AS m_goods,
         coalesce(median(CNT_PAYMENT), 12.0) AS m_cnt
  FROM raw
), p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS,
         coalesce(AMT_CREDIT, m_credit) AS AMT_CREDIT, coalesce(AMT_ANNUITY, m_annuity) AS AMT_ANNUITY,
         coalesce(AMT_APPLICATION, m_application) AS AMT_APPLICATION, coalesce(AMT_GOODS_PRICE, m_goods) AS AMT_GOODS_PRICE,
         CAST(trunc(coalesce(CNT_PAYMENT, m_cnt)) AS BIGINT) AS CNT_PAYMENT,
         CAST(trunc(coalesce(DAYS_DECISION, 0.0)) AS BIGINT) AS DAYS_DECISION
  FROM raw, med
)
SELECT SK_ID_CURR,
       CAST(count(SK_ID_PREV) AS BIGINT) AS prev_app_count,
       avg(AMT_CREDIT) AS prev_app_avg_credit, sum(AMT_CREDIT) AS prev_app_sum_AMT_CREDIT,
       max(AMT_CREDIT) AS prev_app_max_AMT_CREDIT,
       avg(AMT_ANNUITY) AS prev_app_avg_annuity, sum(AMT_ANNUITY) AS prev_app_sum_AMT_ANNUITY,
       avg(AMT_APPLICATION) AS prev_app_mean_AMT_APPLICATION, sum(AMT_APPLICATION) AS prev_app_sum_AMT_APPLICATION,
       avg(AMT_GOODS_PRICE) AS prev_app_avg_goods_price, sum(AMT_GOODS_PRICE) AS prev_app_sum_AMT_GOODS_PRICE,
       avg(DAYS_DECISION) AS prev_app_avg_days_decision,
       avg(CNT_PAYMENT) AS prev_app_mean_CNT_PAYMENT, CAST(sum(CNT_PAYMENT) AS BIGINT) AS prev_app_sum_CNT_PAYMENT,
       CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS BIGINT) AS prev_app_approved_count,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') / count(SK_ID_PREV) AS prev_app_approval_rate,
       CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS BIGINT) AS prev_app_refused_count
FROM p
GROUP BY SK_ID_CURR
