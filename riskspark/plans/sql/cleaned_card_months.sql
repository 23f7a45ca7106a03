-- Card months with missing status as Unknown, missing amounts 0.0 and counts truncated to integers.
SELECT CAST(SK_ID_PREV AS BIGINT) AS SK_ID_PREV,
       CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(MONTHS_BALANCE AS DOUBLE)) THEN NULL ELSE CAST(MONTHS_BALANCE AS DOUBLE) END, 0.0)) AS BIGINT) AS MONTHS_BALANCE,
       coalesce(CASE WHEN isnan(CAST(AMT_BALANCE AS DOUBLE)) THEN NULL ELSE CAST(AMT_BALANCE AS DOUBLE) END, 0.0) AS AMT_BALANCE,
       coalesce(CASE WHEN isnan(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) END, 0.0) AS AMT_CREDIT_LIMIT_ACTUAL,
       coalesce(CASE WHEN isnan(CAST(AMT_DRAWINGS_ATM_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DRAWINGS_ATM_CURRENT AS DOUBLE) END, 0.0) AS AMT_DRAWINGS_ATM_CURRENT,
       coalesce(CASE WHEN isnan(CAST(AMT_DRAWINGS_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DRAWINGS_CURRENT AS DOUBLE) END, 0.0) AS AMT_DRAWINGS_CURRENT,
       coalesce(CASE WHEN isnan(CAST(AMT_DRAWINGS_OTHER_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DRAWINGS_OTHER_CURRENT AS DOUBLE) END, 0.0) AS AMT_DRAWINGS_OTHER_CURRENT,
       coalesce(CASE WHEN isnan(CAST(AMT_DRAWINGS_POS_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DRAWINGS_POS_CURRENT AS DOUBLE) END, 0.0) AS AMT_DRAWINGS_POS_CURRENT,
       coalesce(CASE WHEN isnan(CAST(AMT_INST_MIN_REGULARITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_INST_MIN_REGULARITY AS DOUBLE) END, 0.0) AS AMT_INST_MIN_REGULARITY,
       coalesce(CASE WHEN isnan(CAST(AMT_PAYMENT_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_PAYMENT_CURRENT AS DOUBLE) END, 0.0) AS AMT_PAYMENT_CURRENT,
       coalesce(CASE WHEN isnan(CAST(AMT_PAYMENT_TOTAL_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_PAYMENT_TOTAL_CURRENT AS DOUBLE) END, 0.0) AS AMT_PAYMENT_TOTAL_CURRENT,
       coalesce(CASE WHEN isnan(CAST(AMT_RECEIVABLE_PRINCIPAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_RECEIVABLE_PRINCIPAL AS DOUBLE) END, 0.0) AS AMT_RECEIVABLE_PRINCIPAL,
       coalesce(CASE WHEN isnan(CAST(AMT_RECIVABLE AS DOUBLE)) THEN NULL ELSE CAST(AMT_RECIVABLE AS DOUBLE) END, 0.0) AS AMT_RECIVABLE,
       coalesce(CASE WHEN isnan(CAST(AMT_TOTAL_RECEIVABLE AS DOUBLE)) THEN NULL ELSE CAST(AMT_TOTAL_RECEIVABLE AS DOUBLE) END, 0.0) AS AMT_TOTAL_RECEIVABLE,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(CNT_DRAWINGS_ATM_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_DRAWINGS_ATM_CURRENT AS DOUBLE) END, 0.0)) AS BIGINT) AS CNT_DRAWINGS_ATM_CURRENT,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(CNT_DRAWINGS_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_DRAWINGS_CURRENT AS DOUBLE) END, 0.0)) AS BIGINT) AS CNT_DRAWINGS_CURRENT,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(CNT_DRAWINGS_OTHER_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_DRAWINGS_OTHER_CURRENT AS DOUBLE) END, 0.0)) AS BIGINT) AS CNT_DRAWINGS_OTHER_CURRENT,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(CNT_DRAWINGS_POS_CURRENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_DRAWINGS_POS_CURRENT AS DOUBLE) END, 0.0)) AS BIGINT) AS CNT_DRAWINGS_POS_CURRENT,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(CNT_INSTALMENT_MATURE_CUM AS DOUBLE)) THEN NULL ELSE CAST(CNT_INSTALMENT_MATURE_CUM AS DOUBLE) END, 0.0)) AS BIGINT) AS CNT_INSTALMENT_MATURE_CUM,
       coalesce(NAME_CONTRACT_STATUS, 'Unknown') AS NAME_CONTRACT_STATUS,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(SK_DPD AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD AS DOUBLE) END, 0.0)) AS BIGINT) AS SK_DPD,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(SK_DPD_DEF AS DOUBLE)) THEN NULL ELSE CAST(SK_DPD_DEF AS DOUBLE) END, 0.0)) AS BIGINT) AS SK_DPD_DEF
FROM credit_card_balance
