-- Per applicant: shares of cleaned payments on time, early, and above the amount due.
WITH i AS (
  SELECT SK_ID_CURR,
         coalesce(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END, 0.0) AS AMT_PAYMENT,
         coalesce(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END, 0.0) AS AMT_INSTALMENT,
         CAST(trunc(coalesce(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END, 0.0)) AS BIGINT)
         - CAST(trunc(coalesce(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END, 0.0)) AS BIGINT) AS days_late
  FROM installments_payments
)
SELECT SK_ID_CURR,
       avg(CASE WHEN days_late <= 0 THEN 1.0 ELSE 0.0 END) AS installments_on_time_ratio,
       avg(CASE WHEN days_late < 0 THEN 1.0 ELSE 0.0 END) AS installments_early_ratio,
       avg(CASE WHEN AMT_PAYMENT > AMT_INSTALMENT THEN 1.0 ELSE 0.0 END) AS installments_overpayment_ratio
FROM i GROUP BY SK_ID_CURR
