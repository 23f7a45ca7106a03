-- History rows whose parent key is absent, per link.
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test),
links AS (
  SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS parent_key, SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps) AS has_parent, SK_ID_CURR AS k FROM bureau
  UNION ALL SELECT 'previous_application', 'SK_ID_CURR', SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps), SK_ID_CURR FROM previous_application
  UNION ALL SELECT 'installments_payments', 'SK_ID_PREV', SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application), SK_ID_PREV FROM installments_payments
  UNION ALL SELECT 'credit_card_balance', 'SK_ID_PREV', SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application), SK_ID_PREV FROM credit_card_balance
  UNION ALL SELECT 'bureau_balance', 'SK_ID_BUREAU', SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau), SK_ID_BUREAU FROM bureau_balance
)
SELECT table_name, parent_key,
       CAST(count(*) FILTER (WHERE NOT has_parent) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT k) FILTER (WHERE NOT has_parent) AS BIGINT) AS orphan_keys,
       CAST(count(*) AS BIGINT) AS total_rows
FROM links GROUP BY table_name, parent_key
