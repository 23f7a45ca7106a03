-- Instalments due each month by every new applicant, against income.
WITH credits AS (
    SELECT DISTINCT ON (SK_ID_BUREAU) SK_ID_CURR, CREDIT_ACTIVE, CASE WHEN NOT isnan(AMT_ANNUITY) THEN AMT_ANNUITY END AS annuity,
           CASE WHEN NOT isnan(AMT_CREDIT_SUM_DEBT) THEN AMT_CREDIT_SUM_DEBT END AS debt, CASE WHEN NOT isnan(DAYS_CREDIT_ENDDATE) THEN DAYS_CREDIT_ENDDATE END AS end_day
    FROM bureau
), lenders AS (
    SELECT SK_ID_CURR, sum(greatest(coalesce(CASE WHEN annuity > 0 THEN annuity
        ELSE debt / (CASE WHEN end_day IS NULL THEN 12 WHEN end_day < 30 THEN 1 ELSE end_day / 30 END) END, 0), 0)) AS due
    FROM credits WHERE CREDIT_ACTIVE = 'Active' GROUP BY SK_ID_CURR
), loans AS (
    SELECT SK_ID_CURR, sum(greatest(coalesce(CASE WHEN NOT isnan(AMT_ANNUITY) THEN AMT_ANNUITY END, 0), 0)) AS due
    FROM previous_application
    WHERE NAME_CONTRACT_STATUS = 'Approved' AND NAME_CONTRACT_TYPE IS DISTINCT FROM 'Revolving loans'
      AND CASE WHEN NOT isnan(DAYS_TERMINATION) THEN DAYS_TERMINATION END > 0
    GROUP BY SK_ID_CURR
), months AS (
    SELECT DISTINCT ON (SK_ID_PREV) SK_ID_CURR, NAME_CONTRACT_STATUS AS status, CASE WHEN NOT isnan(AMT_INST_MIN_REGULARITY) THEN AMT_INST_MIN_REGULARITY END AS due
    FROM credit_card_balance ORDER BY SK_ID_PREV, MONTHS_BALANCE DESC NULLS LAST
), cards AS (
    SELECT SK_ID_CURR, sum(greatest(coalesce(due, 0), 0)) AS due FROM months WHERE status = 'Active' GROUP BY SK_ID_CURR
), applicants AS (
    SELECT DISTINCT ON (SK_ID_CURR) SK_ID_CURR, CASE WHEN NOT isnan(AMT_INCOME_TOTAL) THEN AMT_INCOME_TOTAL END AS income, CASE WHEN NOT isnan(AMT_ANNUITY) THEN AMT_ANNUITY END AS requested
    FROM application_test
)
SELECT a.SK_ID_CURR, income, requested, coalesce(l.due, 0) AS other_lenders, coalesce(o.due, 0) AS own_loans, coalesce(c.due, 0) AS own_cards,
       CASE WHEN income > 0 THEN (requested + coalesce(l.due, 0) + coalesce(o.due, 0) + coalesce(c.due, 0)) / income END AS burden
FROM applicants a LEFT JOIN lenders l USING (SK_ID_CURR) LEFT JOIN loans o USING (SK_ID_CURR) LEFT JOIN cards c USING (SK_ID_CURR)
