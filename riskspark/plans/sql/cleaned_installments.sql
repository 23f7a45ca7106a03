-- Instalment payments with missing numbers 0 and day and instalment columns truncated to integers.
SELECT SK_ID_PREV, SK_ID_CURR,
       CAST(trunc(coalesce(CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END, 0.0)) AS BIGINT) AS NUM_INSTALMENT_VERSION,
       CAST(coalesce(NUM_INSTALMENT_NUMBER, 0) AS BIGINT) AS NUM_INSTALMENT_NUMBER,
       CAST(trunc(coalesce(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END, 0.0)) AS BIGINT) AS DAYS_INSTALMENT,
       CAST(trunc(coalesce(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END, 0.0)) AS BIGINT) AS DAYS_ENTRY_PAYMENT,
       coalesce(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END, 0.0) AS AMT_INSTALMENT,
       coalesce(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END, 0.0) AS AMT_PAYMENT
FROM installments_payments
