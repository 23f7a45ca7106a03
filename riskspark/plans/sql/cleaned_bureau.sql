-- Bureau credits with missing text as Unknown, missing amounts 0 and day counts truncated to integers.
SELECT CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR,
       CAST(SK_ID_BUREAU AS BIGINT) AS SK_ID_BUREAU,
       coalesce(CREDIT_ACTIVE, 'Unknown') AS CREDIT_ACTIVE,
       coalesce(CREDIT_CURRENCY, 'Unknown') AS CREDIT_CURRENCY,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(DAYS_CREDIT AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_CREDIT,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(CREDIT_DAY_OVERDUE AS DOUBLE)) THEN NULL ELSE CAST(CREDIT_DAY_OVERDUE AS DOUBLE) END, 0.0)) AS BIGINT) AS CREDIT_DAY_OVERDUE,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_CREDIT_ENDDATE AS DOUBLE)) THEN NULL ELSE CAST(DAYS_CREDIT_ENDDATE AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_CREDIT_ENDDATE,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_ENDDATE_FACT AS DOUBLE)) THEN NULL ELSE CAST(DAYS_ENDDATE_FACT AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_ENDDATE_FACT,
       coalesce(CASE WHEN isnan(CAST(AMT_CREDIT_MAX_OVERDUE AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT_MAX_OVERDUE AS DOUBLE) END, 0.0) AS AMT_CREDIT_MAX_OVERDUE,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(CNT_CREDIT_PROLONG AS DOUBLE)) THEN NULL ELSE CAST(CNT_CREDIT_PROLONG AS DOUBLE) END, 0.0)) AS BIGINT) AS CNT_CREDIT_PROLONG,
       coalesce(CASE WHEN isnan(CAST(AMT_CREDIT_SUM AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT_SUM AS DOUBLE) END, 0.0) AS AMT_CREDIT_SUM,
       coalesce(CASE WHEN isnan(CAST(AMT_CREDIT_SUM_DEBT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT_SUM_DEBT AS DOUBLE) END, 0.0) AS AMT_CREDIT_SUM_DEBT,
       coalesce(CASE WHEN isnan(CAST(AMT_CREDIT_SUM_LIMIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT_SUM_LIMIT AS DOUBLE) END, 0.0) AS AMT_CREDIT_SUM_LIMIT,
       coalesce(CASE WHEN isnan(CAST(AMT_CREDIT_SUM_OVERDUE AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT_SUM_OVERDUE AS DOUBLE) END, 0.0) AS AMT_CREDIT_SUM_OVERDUE,
       coalesce(CREDIT_TYPE, 'Unknown') AS CREDIT_TYPE,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_CREDIT_UPDATE AS DOUBLE)) THEN NULL ELSE CAST(DAYS_CREDIT_UPDATE AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_CREDIT_UPDATE,
       coalesce(CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END, 0.0) AS AMT_ANNUITY
FROM bureau
