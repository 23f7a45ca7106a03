-- Approved loans of at least 395 days ago: outcome of the first year and the applicant's history before the decision day.
WITH paid AS (
    SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, CASE WHEN NOT isnan(NUM_INSTALMENT_VERSION) THEN NUM_INSTALMENT_VERSION END AS version, NUM_INSTALMENT_NUMBER,
           CASE WHEN NOT isnan(DAYS_INSTALMENT) THEN DAYS_INSTALMENT END AS due_day, CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS paid_day,
           CASE WHEN NOT isnan(AMT_INSTALMENT) THEN AMT_INSTALMENT END AS due, CASE WHEN NOT isnan(AMT_PAYMENT) THEN AMT_PAYMENT END AS amount
    FROM installments_payments
), credits AS (
    SELECT DISTINCT ON (SK_ID_BUREAU) SK_ID_CURR, DAYS_CREDIT AS day, CASE WHEN NOT isnan(AMT_CREDIT_SUM) THEN AMT_CREDIT_SUM END AS amount FROM bureau
), loans AS (
    SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.DAYS_DECISION AS decision_day, max(CASE WHEN paid_day IS NULL OR paid_day >= due_day + 30 THEN 1 ELSE 0 END) AS fell_behind
    FROM previous_application p JOIN paid ON p.SK_ID_PREV = paid.SK_ID_PREV
    WHERE NAME_CONTRACT_STATUS = 'Approved' AND DAYS_DECISION <= -395 AND due_day > DAYS_DECISION AND due_day <= DAYS_DECISION + 365
    GROUP BY ALL
), applications AS (
    SELECT l.SK_ID_PREV, count(*) AS n, count(*) FILTER (NAME_CONTRACT_STATUS = 'Refused') AS refused
    FROM loans l JOIN previous_application e ON e.SK_ID_CURR = l.SK_ID_CURR AND e.DAYS_DECISION < decision_day GROUP BY ALL
), borrowed AS (
    SELECT l.SK_ID_PREV, count(*) AS n, sum(amount) AS amount FROM loans l JOIN credits c ON c.SK_ID_CURR = l.SK_ID_CURR AND day < decision_day GROUP BY ALL
), payments AS (
    SELECT l.SK_ID_PREV, count(*) AS n, sum(amount) AS amount, count(*) FILTER (paid_day > due_day) AS late, max(paid_day - due_day) AS days_late
    FROM loans l JOIN paid p ON p.SK_ID_CURR = l.SK_ID_CURR AND paid_day < decision_day GROUP BY ALL
)
SELECT l.SK_ID_PREV, SK_ID_CURR, decision_day, fell_behind, coalesce(a.n, 0) AS prior_applications, coalesce(refused, 0) AS prior_refusals,
       coalesce(b.n, 0) AS prior_credits, coalesce(b.amount, 0) AS prior_credit_amount, coalesce(p.n, 0) AS prior_payments,
       coalesce(p.amount, 0) AS prior_amount_paid, coalesce(late, 0) AS prior_late_payments, days_late::bigint AS prior_max_days_late
FROM loans l LEFT JOIN applications a USING (SK_ID_PREV) LEFT JOIN borrowed b USING (SK_ID_PREV) LEFT JOIN payments p USING (SK_ID_PREV)
