-- Per history table: applicants of application_train with and without rows there, and their rows.
WITH a AS (SELECT DISTINCT SK_ID_CURR FROM application_train),
h AS (
  SELECT 'bureau' AS table_name, SK_ID_CURR FROM bureau
  UNION ALL SELECT 'previous_application', SK_ID_CURR FROM previous_application
  UNION ALL SELECT 'installments_payments', SK_ID_CURR FROM installments_payments
  UNION ALL SELECT 'credit_card_balance', SK_ID_CURR FROM credit_card_balance
), per AS (SELECT table_name, SK_ID_CURR, count(*) AS n FROM h GROUP BY table_name, SK_ID_CURR),
t AS (SELECT * FROM (VALUES ('bureau'), ('previous_application'), ('installments_payments'), ('credit_card_balance')) v(table_name))
SELECT t.table_name,
       CAST((SELECT count(*) FROM a) AS BIGINT) AS applicants,
       CAST(count(per.SK_ID_CURR) AS BIGINT) AS with_history,
       CAST((SELECT count(*) FROM a) - count(per.SK_ID_CURR) AS BIGINT) AS without_history,
       CAST(coalesce(sum(per.n), 0) AS BIGINT) AS history_rows
FROM t LEFT JOIN (per JOIN a USING (SK_ID_CURR)) ON per.table_name = t.table_name
GROUP BY t.table_name
