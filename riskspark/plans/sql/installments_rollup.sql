-- Per-applicant repayment features over cleaned instalment payments.
WITH i AS (
  SELECT SK_ID_CURR, NUM_INSTALMENT_NUMBER,
         coalesce(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END, 0.0) AS AMT_PAYMENT,
         coalesce(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END, 0.0) AS AMT_INSTALMENT,
         CAST(trunc(coalesce(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END, 0.0)) AS BIGINT) AS paid_day,
         CAST(trunc(coalesce(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END, 0.0)) AS BIGINT) AS due_day
  FROM installments_payments
), m AS (
  SELECT *, CASE WHEN AMT_INSTALMENT = 0 THEN 0.0 ELSE AMT_PAYMENT / AMT_INSTALMENT END AS payment_ratio,
         paid_day - due_day AS days_late
  FROM i
)
SELECT SK_ID_CURR,
       CAST(count(*) AS BIGINT) AS installments_count,
       avg(AMT_PAYMENT) AS installments_avg_payment_amount,
       sum(AMT_PAYMENT) AS installments_total_paid,
       coalesce(stddev_samp(AMT_PAYMENT), 0.0) AS installments_std_AMT_PAYMENT,
       avg(AMT_INSTALMENT) AS installments_avg_instalment_amount,
       sum(AMT_INSTALMENT) AS installments_sum_AMT_INSTALMENT,
       avg(payment_ratio) AS installments_payment_ratio,
       coalesce(1.0 / (1.0 + stddev_samp(payment_ratio)), 1.0) AS installments_payment_consistency,
       avg(days_late) AS installments_avg_days_late,
       CAST(max(days_late) AS BIGINT) AS installments_max_days_late,
       CAST(count(*) FILTER (WHERE days_late > 0) AS BIGINT) AS installments_late_payment_count
FROM m
GROUP BY SK_ID_CURR
