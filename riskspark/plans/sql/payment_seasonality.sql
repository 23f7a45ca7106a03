-- Per applicant: share of the amount paid in each quarter of the year counted from the application day.
WITH i AS (
  SELECT SK_ID_CURR,
         coalesce(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END, 0.0) AS amt,
         CAST(trunc(coalesce(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END, 0.0)) AS BIGINT) AS d
  FROM installments_payments
), q AS (
  SELECT SK_ID_CURR, amt, CAST(floor((((d % 365) + 365) % 365) * 4 / 365.0) AS INTEGER) AS quarter FROM i
)
SELECT SK_ID_CURR,
       CASE WHEN sum(amt) <> 0 THEN sum(CASE WHEN quarter = 0 THEN amt ELSE 0.0 END) / sum(amt) ELSE 0.0 END AS installments_paid_share_q0,
       CASE WHEN sum(amt) <> 0 THEN sum(CASE WHEN quarter = 1 THEN amt ELSE 0.0 END) / sum(amt) ELSE 0.0 END AS installments_paid_share_q1,
       CASE WHEN sum(amt) <> 0 THEN sum(CASE WHEN quarter = 2 THEN amt ELSE 0.0 END) / sum(amt) ELSE 0.0 END AS installments_paid_share_q2,
       CASE WHEN sum(amt) <> 0 THEN sum(CASE WHEN quarter = 3 THEN amt ELSE 0.0 END) / sum(amt) ELSE 0.0 END AS installments_paid_share_q3
FROM q GROUP BY SK_ID_CURR
