-- Bureau months with a missing status as X and a missing month as 0.
SELECT SK_ID_BUREAU, CAST(coalesce(MONTHS_BALANCE, 0) AS BIGINT) AS MONTHS_BALANCE, coalesce(STATUS, 'X') AS STATUS
FROM bureau_balance
