-- Per applicant and 30-day month before the application: bureau credits opened, card months past due, late payments.
WITH b AS (
  SELECT SK_ID_CURR, CAST(ceil(-CAST(coalesce(DAYS_CREDIT, 0) AS DOUBLE) / 30.0) AS BIGINT) AS month_before,
         count(*) AS bureau_credits_opened
  FROM bureau GROUP BY ALL
), c AS (
  SELECT SK_ID_CURR, CAST(-coalesce(MONTHS_BALANCE, 0) AS BIGINT) AS month_before,
         count(*) FILTER (WHERE coalesce(SK_DPD, 0) > 0) AS card_months_past_due
  FROM credit_card_balance GROUP BY ALL
), i AS (
  SELECT SK_ID_CURR,
         CAST(ceil(-CAST(trunc(coalesce(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END, 0.0)) AS DOUBLE) / 30.0) AS BIGINT) AS month_before,
         count(*) FILTER (WHERE CAST(trunc(coalesce(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END, 0.0)) AS BIGINT)
                              - CAST(trunc(coalesce(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END, 0.0)) AS BIGINT) > 0) AS late_payments
  FROM installments_payments GROUP BY ALL
)
SELECT coalesce(b.SK_ID_CURR, c.SK_ID_CURR, i.SK_ID_CURR) AS SK_ID_CURR,
       coalesce(b.month_before, c.month_before, i.month_before) AS month_before,
       CAST(coalesce(b.bureau_credits_opened, 0) AS BIGINT) AS bureau_credits_opened,
       CAST(coalesce(c.card_months_past_due, 0) AS BIGINT) AS card_months_past_due,
       CAST(coalesce(i.late_payments, 0) AS BIGINT) AS late_payments
FROM b FULL JOIN c ON b.SK_ID_CURR = c.SK_ID_CURR AND b.month_before = c.month_before
       FULL JOIN i ON coalesce(b.SK_ID_CURR, c.SK_ID_CURR) = i.SK_ID_CURR AND coalesce(b.month_before, c.month_before) = i.month_before
