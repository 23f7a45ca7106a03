-- Per-applicant card features over cleaned card months, with the per-month measures.
WITH c AS (
  SELECT SK_ID_CURR, NAME_CONTRACT_STATUS,
         coalesce(CASE WHEN isnan(CAST(AMT_BALANCE AS DOUBLE)) THEN NULL ELSE CAST(AMT_BALANCE AS DOUBLE) END, 0.0) AS AMT_BALANCE,
         coalesce(CASE WHEN isnan(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) END, 0.0) AS AMT_CREDIT_LIMIT_ACTUAL,
         coalesce(CASE WHEN isnan(CAST(AMT_DRAWINGS_ATM_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DRAWINGS_ATM_CURRENT AS DOUBLE) END, 0.0) AS AMT_DRAWINGS_ATM_CURRENT,
         coalesce(CASE WHEN isnan(CAST(AMT_DRAWINGS_OTHER_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DRAWINGS_OTHER_CURRENT AS DOUBLE) END, 0.0) AS AMT_DRAWINGS_OTHER_CURRENT,
         coalesce(CASE WHEN isnan(CAST(AMT_DRAWINGS_POS_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DRAWINGS_POS_CURRENT AS DOUBLE) END, 0.0) AS AMT_DRAWINGS_POS_CURRENT,
         coalesce(CASE WHEN isnan(CAST(AMT_INST_MIN_REGULARITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_INST_MIN_REGULARITY AS DOUBLE) END, 0.0) AS AMT_INST_MIN_REGULARITY,
         coalesce(CASE WHEN isnan(CAST(AMT_PAYMENT_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_PAYMENT_CURRENT AS DOUBLE) END, 0.0) AS AMT_PAYMENT_CURRENT,
         coalesce(CASE WHEN isnan(CAST(AMT_PAYMENT_TOTAL_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_PAYMENT_TOTAL_CURRENT AS DOUBLE) END, 0.0) AS AMT_PAYMENT_TOTAL_CURRENT,
         CAST(trunc(coalesce(CASE WHEN isnan(CAST(MONTHS_BALANCE AS DOUBLE)) THEN NULL ELSE CAST(MONTHS_BALANCE AS DOUBLE) END, 0.0)) AS BIGINT) AS MONTHS_BALANCE,
         CAST(trunc(coalesce(CASE WHEN isnan(CAST(CNT_DRAWINGS_ATM_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_DRAWINGS_ATM_CURRENT AS DOUBLE) END, 0.0)) AS BIGINT) AS CNT_DRAWINGS_ATM_CURRENT,
         CAST(trunc(coalesce(CASE WHEN isnan(CAST(CNT_DRAWINGS_POS_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_DRAWINGS_POS_CURRENT AS DOUBLE) END, 0.0)) AS BIGINT) AS CNT_DRAWINGS_POS_CURRENT,
         CAST(trunc(coalesce(CASE WHEN isnan(CAST(SK_DPD AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD AS DOUBLE) END, 0.0)) AS BIGINT) AS SK_DPD,
         CAST(trunc(coalesce(CASE WHEN isnan(CAST(SK_DPD_DEF AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD_DEF AS DOUBLE) END, 0.0)) AS BIGINT) AS SK_DPD_DEF
  FROM credit_card_balance
), m AS (
  SELECT *,
         CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN 0.0 ELSE AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END AS balance_utilization,
         CASE WHEN AMT_INST_MIN_REGULARITY = 0 THEN 0.0 ELSE AMT_PAYMENT_CURRENT / AMT_INST_MIN_REGULARITY END AS payment_ratio,
         AMT_DRAWINGS_ATM_CURRENT + AMT_DRAWINGS_POS_CURRENT + AMT_DRAWINGS_OTHER_CURRENT AS total_drawings,
         CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN 0.0
              ELSE (AMT_DRAWINGS_ATM_CURRENT + AMT_DRAWINGS_POS_CURRENT + AMT_DRAWINGS_OTHER_CURRENT) / AMT_CREDIT_LIMIT_ACTUAL END AS spending_ratio
  FROM c
)
SELECT SK_ID_CURR,
       CAST(count(MONTHS_BALANCE) AS BIGINT) AS cc_active_months,
       avg(AMT_BALANCE) AS cc_avg_balance, max(AMT_BALANCE) AS cc_max_AMT_BALANCE,
       coalesce(stddev_samp(AMT_BALANCE), 0.0) AS cc_std_AMT_BALANCE,
       avg(AMT_CREDIT_LIMIT_ACTUAL) AS cc_avg_credit_limit, max(AMT_CREDIT_LIMIT_ACTUAL) AS cc_max_AMT_CREDIT_LIMIT_ACTUAL,
       avg(AMT_PAYMENT_CURRENT) AS cc_avg_payment_amount, sum(AMT_PAYMENT_CURRENT) AS cc_sum_AMT_PAYMENT_CURRENT,
       coalesce(stddev_samp(AMT_PAYMENT_CURRENT), 0.0) AS cc_std_AMT_PAYMENT_CURRENT,
       avg(AMT_PAYMENT_TOTAL_CURRENT) AS cc_mean_AMT_PAYMENT_TOTAL_CURRENT, sum(AMT_PAYMENT_TOTAL_CURRENT) AS cc_sum_AMT_PAYMENT_TOTAL_CURRENT,
       avg(AMT_DRAWINGS_ATM_CURRENT) AS cc_avg_drawings_atm, sum(AMT_DRAWINGS_ATM_CURRENT) AS cc_sum_AMT_DRAWINGS_ATM_CURRENT,
       avg(AMT_DRAWINGS_POS_CURRENT) AS cc_avg_drawings_pos, sum(AMT_DRAWINGS_POS_CURRENT) AS cc_sum_AMT_DRAWINGS_POS_CURRENT,
       avg(AMT_DRAWINGS_OTHER_CURRENT) AS cc_mean_AMT_DRAWINGS_OTHER_CURRENT, sum(AMT_DRAWINGS_OTHER_CURRENT) AS cc_sum_AMT_DRAWINGS_OTHER_CURRENT,
       avg(CNT_DRAWINGS_ATM_CURRENT) AS cc_mean_CNT_DRAWINGS_ATM_CURRENT, CAST(sum(CNT_DRAWINGS_ATM_CURRENT) AS BIGINT) AS cc_sum_CNT_DRAWINGS_ATM_CURRENT,
       avg(CNT_DRAWINGS_POS_CURRENT) AS cc_mean_CNT_DRAWINGS_POS_CURRENT, CAST(sum(CNT_DRAWINGS_POS_CURRENT) AS BIGINT) AS cc_sum_CNT_DRAWINGS_POS_CURRENT,
       avg(SK_DPD) AS cc_avg_dpd, CAST(max(SK_DPD) AS BIGINT) AS cc_max_dpd, CAST(sum(SK_DPD) AS BIGINT) AS cc_sum_SK_DPD,
       avg(SK_DPD_DEF) AS cc_mean_SK_DPD_DEF, CAST(max(SK_DPD_DEF) AS BIGINT) AS cc_max_SK_DPD_DEF, CAST(sum(SK_DPD_DEF) AS BIGINT) AS cc_sum_SK_DPD_DEF,
       avg(balance_utilization) AS cc_avg_balance_utilization, max(balance_utilization) AS cc_max_balance_utilization,
       coalesce(stddev_samp(balance_utilization), 0.0) AS cc_std_balance_utilization,
       avg(payment_ratio) AS cc_mean_payment_ratio,
       coalesce(1.0 / (1.0 + stddev_samp(payment_ratio)), 1.0) AS cc_payment_consistency,
       avg(total_drawings) AS cc_mean_total_drawings, sum(total_drawings) AS cc_total_drawings,
       avg(spending_ratio) AS cc_mean_spending_ratio, max(spending_ratio) AS cc_max_spending_ratio,
       coalesce(1.0 / (1.0 + stddev_samp(payment_ratio)), 1.0) / (1.0 + avg(SK_DPD)) AS cc_payment_behavior_score,
       CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active') AS BIGINT) AS cc_active_contracts,
       CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Completed') AS BIGINT) AS cc_completed_contracts,
       CAST(count(MONTHS_BALANCE) AS BIGINT) AS cc_balance_count
FROM m
GROUP BY SK_ID_CURR
