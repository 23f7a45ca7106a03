-- Per applicant: sample deviation of monthly drawings (0 for one month) and share of months past due.
WITH c AS (
  SELECT SK_ID_CURR, coalesce(SK_DPD, 0) AS SK_DPD,
         coalesce(CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END, 0.0)
         + coalesce(CASE WHEN isnan(AMT_DRAWINGS_POS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_POS_CURRENT END, 0.0)
         + coalesce(CASE WHEN isnan(AMT_DRAWINGS_OTHER_CURRENT) THEN NULL ELSE AMT_DRAWINGS_OTHER_CURRENT END, 0.0) AS total_drawings
  FROM credit_card_balance
)
SELECT SK_ID_CURR, coalesce(stddev_samp(total_drawings), 0.0) AS cc_spending_volatility,
       avg(CASE WHEN SK_DPD > 0 THEN 1.0 ELSE 0.0 END) AS cc_dpd_frequency
FROM c GROUP BY SK_ID_CURR
