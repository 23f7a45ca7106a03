-- Per applicant, source table, column and value: rows and share of the applicant's rows in that table.
WITH v AS (
  SELECT SK_ID_CURR, 'bureau' AS source_table, 'CREDIT_TYPE' AS column_name, coalesce(CREDIT_TYPE, 'Unknown') AS value FROM bureau
  UNION ALL SELECT SK_ID_CURR, 'bureau', 'CREDIT_ACTIVE', coalesce(CREDIT_ACTIVE, 'Unknown') FROM bureau
  UNION ALL SELECT SK_ID_CURR, 'previous_application', 'NAME_CONTRACT_TYPE', coalesce(NAME_CONTRACT_TYPE, 'Unknown') FROM previous_application
  UNION ALL SELECT SK_ID_CURR, 'credit_card_balance', 'NAME_CONTRACT_STATUS', coalesce(NAME_CONTRACT_STATUS, 'Unknown') FROM credit_card_balance
), c AS (
  SELECT SK_ID_CURR, source_table, column_name, value, count(*) AS n FROM v GROUP BY ALL
)
SELECT SK_ID_CURR, source_table, column_name, value, CAST(n AS BIGINT) AS count,
       n / CAST(sum(n) OVER (PARTITION BY SK_ID_CURR, source_table, column_name) AS DOUBLE) AS share
FROM c
