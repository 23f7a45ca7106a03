-- Every month of every loan, one by one: at risk until the loan falls 30 days behind or is too young to tell.
WITH due AS (
    SELECT SK_ID_PREV, CASE WHEN NOT isnan(DAYS_INSTALMENT) THEN DAYS_INSTALMENT END AS due_day, CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS paid_day
    FROM installments_payments
), loans AS (
    SELECT SK_ID_PREV, coalesce(PRODUCT_COMBINATION, 'Unknown') AS product, DAYS_DECISION AS decided,
           (SELECT min(due_day) + 30 FROM due d WHERE d.SK_ID_PREV = p.SK_ID_PREV AND due_day > DAYS_DECISION
               AND (paid_day IS NULL OR paid_day - due_day >= 30)) AS behind_day
    FROM previous_application p
    WHERE NAME_CONTRACT_STATUS = 'Approved' AND DAYS_DECISION IS NOT NULL AND SK_ID_PREV IN (SELECT SK_ID_PREV FROM due)
), months AS (
    SELECT product, m.month, floor((behind_day - decided) / 30) AS behind_month
    FROM loans, range(0, 400) m(month)
    WHERE decided + 30 * (m.month + 1) <= 0
), counts AS (
    SELECT product, month, count(*) AS at_risk, count(*) FILTER (behind_month = month) AS fell_behind
    FROM months WHERE behind_month IS NULL OR behind_month >= month GROUP BY product, month
)
SELECT product, month::int AS month, at_risk, fell_behind,
       1 - product(1 - fell_behind / at_risk) OVER (PARTITION BY counts.product ORDER BY month) AS arrears_share
FROM counts
