-- Per earlier loan, payments settled against their own instalments.
WITH known AS (
    SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
           CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS version,
           CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS due_day,
           CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS paid_day,
           CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS due,
           CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS paid
    FROM installments_payments
), instalments AS (
    SELECT SK_ID_PREV, due_day, coalesce(max(due), 0) AS due, coalesce(sum(paid), 0) AS paid
    FROM known GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER, due_day
), settled AS (
    SELECT *, CASE WHEN due - paid < 0.005 THEN 0 ELSE due - paid END AS shortfall FROM instalments
)
SELECT SK_ID_PREV, count(*) AS instalments,
       count(*) FILTER (shortfall = 0) AS paid_in_full,
       count(*) FILTER (shortfall > 0 AND paid > 0) AS part_paid,
       count(*) FILTER (shortfall > 0 AND paid <= 0) AS unpaid,
       sum(due) AS amount_due, sum(paid) AS amount_paid, sum(shortfall) AS arrears,
       min(due_day) FILTER (shortfall > 0) AS oldest_arrears_day
FROM settled GROUP BY SK_ID_PREV
