-- Exact median and fill value of every median-filled column of applications and earlier applications.
WITH am AS (
  SELECT
    median(CASE WHEN isnan(CAST(CNT_CHILDREN AS DOUBLE)) THEN NULL ELSE CAST(CNT_CHILDREN AS DOUBLE) END) AS CNT_CHILDREN,
    median(CASE WHEN isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END) AS AMT_INCOME_TOTAL,
    median(CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS AMT_CREDIT,
    median(CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS AMT_ANNUITY,
    median(CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS AMT_GOODS_PRICE,
    median(CASE WHEN isnan(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END) AS REGION_POPULATION_RELATIVE,
    median(CASE WHEN isnan(CAST(DAYS_BIRTH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_BIRTH AS DOUBLE) END) AS DAYS_BIRTH,
    median(CASE WHEN CASE WHEN isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN NULL ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END = 365243 THEN NULL ELSE CASE WHEN isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN NULL ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END END) AS DAYS_EMPLOYED,
    median(CASE WHEN isnan(CAST(DAYS_REGISTRATION AS DOUBLE)) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END) AS DAYS_REGISTRATION,
    median(CASE WHEN isnan(CAST(DAYS_ID_PUBLISH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_ID_PUBLISH AS DOUBLE) END) AS DAYS_ID_PUBLISH,
    median(CASE WHEN regexp_full_match(OWN_CAR_AGE, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(OWN_CAR_AGE, ' 	

') AS DOUBLE) END) AS OWN_CAR_AGE,
    median(CASE WHEN isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END) AS CNT_FAM_MEMBERS,
    median(CASE WHEN isnan(CAST(REGION_RATING_CLIENT AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT AS DOUBLE) END) AS REGION_RATING_CLIENT,
    median(CASE WHEN isnan(CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) END) AS REGION_RATING_CLIENT_W_CITY,
    median(CASE WHEN isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN NULL ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END) AS HOUR_APPR_PROCESS_START,
    median(CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END) AS EXT_SOURCE_1,
    median(CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END) AS EXT_SOURCE_2,
    median(CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END) AS EXT_SOURCE_3,
    median(CASE WHEN isnan(CAST(APARTMENTS_AVG AS DOUBLE)) THEN NULL ELSE CAST(APARTMENTS_AVG AS DOUBLE) END) AS APARTMENTS_AVG,
    median(CASE WHEN isnan(CAST(YEARS_BUILD_AVG AS DOUBLE)) THEN NULL ELSE CAST(YEARS_BUILD_AVG AS DOUBLE) END) AS YEARS_BUILD_AVG,
    median(CASE WHEN isnan(CAST(LIVINGAREA_AVG AS DOUBLE)) THEN NULL ELSE CAST(LIVINGAREA_AVG AS DOUBLE) END) AS LIVINGAREA_AVG,
    median(CASE WHEN isnan(CAST(APARTMENTS_MEDI AS DOUBLE)) THEN NULL ELSE CAST(APARTMENTS_MEDI AS DOUBLE) END) AS APARTMENTS_MEDI,
    median(CASE WHEN isnan(CAST(LIVINGAREA_MEDI AS DOUBLE)) THEN NULL ELSE CAST(LIVINGAREA_MEDI AS DOUBLE) END) AS LIVINGAREA_MEDI,
    median(CASE WHEN isnan(CAST(TOTALAREA_MODE AS DOUBLE)) THEN NULL ELSE CAST(TOTALAREA_MODE AS DOUBLE) END) AS TOTALAREA_MODE,
    median(CASE WHEN isnan(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END) AS DAYS_LAST_PHONE_CHANGE
  FROM application_train
), pm AS (
  SELECT
    median(CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS AMT_ANNUITY,
    median(CASE WHEN isnan(CAST(AMT_APPLICATION AS DOUBLE)) THEN NULL ELSE CAST(AMT_APPLICATION AS DOUBLE) END) AS AMT_APPLICATION,
    median(CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS AMT_CREDIT,
    median(CASE WHEN isnan(CAST(AMT_DOWN_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DOWN_PAYMENT AS DOUBLE) END) AS AMT_DOWN_PAYMENT,
    median(CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS AMT_GOODS_PRICE,
    median(CASE WHEN isnan(CAST(SELLERPLACE_AREA AS DOUBLE)) THEN NULL ELSE CAST(SELLERPLACE_AREA AS DOUBLE) END) AS SELLERPLACE_AREA,
    median(CASE WHEN isnan(CAST(RATE_DOWN_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(RATE_DOWN_PAYMENT AS DOUBLE) END) AS RATE_DOWN_PAYMENT,
    median(CASE WHEN isnan(CAST(RATE_INTEREST_PRIMARY AS DOUBLE)) THEN NULL ELSE CAST(RATE_INTEREST_PRIMARY AS DOUBLE) END) AS RATE_INTEREST_PRIMARY,
    median(CASE WHEN isnan(CAST(RATE_INTEREST_PRIVILEGED AS DOUBLE)) THEN NULL ELSE CAST(RATE_INTEREST_PRIVILEGED AS DOUBLE) END) AS RATE_INTEREST_PRIVILEGED,
    median(CASE WHEN isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN NULL ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END) AS HOUR_APPR_PROCESS_START,
    median(CASE WHEN isnan(CAST(CNT_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_PAYMENT AS DOUBLE) END) AS CNT_PAYMENT
  FROM previous_application
), a AS (
  SELECT 'CNT_CHILDREN' AS column_name, CNT_CHILDREN AS median FROM am
  UNION ALL SELECT 'AMT_INCOME_TOTAL', AMT_INCOME_TOTAL FROM am
  UNION ALL SELECT 'AMT_CREDIT', AMT_CREDIT FROM am
  UNION ALL SELECT 'AMT_ANNUITY', AMT_ANNUITY FROM am
  UNION ALL SELECT 'AMT_GOODS_PRICE', AMT_GOODS_PRICE FROM am
  UNION ALL SELECT 'REGION_POPULATION_RELATIVE', REGION_POPULATION_RELATIVE FROM am
  UNION ALL SELECT 'DAYS_BIRTH', DAYS_BIRTH FROM am
  UNION ALL SELECT 'DAYS_EMPLOYED', DAYS_EMPLOYED FROM am
  UNION ALL SELECT 'DAYS_REGISTRATION', DAYS_REGISTRATION FROM am
  UNION ALL SELECT 'DAYS_ID_PUBLISH', DAYS_ID_PUBLISH FROM am
  UNION ALL SELECT 'OWN_CAR_AGE', OWN_CAR_AGE FROM am
  UNION ALL SELECT 'CNT_FAM_MEMBERS', CNT_FAM_MEMBERS FROM am
  UNION ALL SELECT 'REGION_RATING_CLIENT', REGION_RATING_CLIENT FROM am
  UNION ALL SELECT 'REGION_RATING_CLIENT_W_CITY', REGION_RATING_CLIENT_W_CITY FROM am
  UNION ALL SELECT 'HOUR_APPR_PROCESS_START', HOUR_APPR_PROCESS_START FROM am
  UNION ALL SELECT 'EXT_SOURCE_1', EXT_SOURCE_1 FROM am
  UNION ALL SELECT 'EXT_SOURCE_2', EXT_SOURCE_2 FROM am
  UNION ALL SELECT 'EXT_SOURCE_3', EXT_SOURCE_3 FROM am
  UNION ALL SELECT 'APARTMENTS_AVG', APARTMENTS_AVG FROM am
  UNION ALL SELECT 'YEARS_BUILD_AVG', YEARS_BUILD_AVG FROM am
  UNION ALL SELECT 'LIVINGAREA_AVG', LIVINGAREA_AVG FROM am
  UNION ALL SELECT 'APARTMENTS_MEDI', APARTMENTS_MEDI FROM am
  UNION ALL SELECT 'LIVINGAREA_MEDI', LIVINGAREA_MEDI FROM am
  UNION ALL SELECT 'TOTALAREA_MODE', TOTALAREA_MODE FROM am
  UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE', DAYS_LAST_PHONE_CHANGE FROM am
), p AS (
  SELECT 'AMT_ANNUITY' AS column_name, AMT_ANNUITY AS median FROM pm
  UNION ALL SELECT 'AMT_APPLICATION', AMT_APPLICATION FROM pm
  UNION ALL SELECT 'AMT_CREDIT', AMT_CREDIT FROM pm
  UNION ALL SELECT 'AMT_DOWN_PAYMENT', AMT_DOWN_PAYMENT FROM pm
  UNION ALL SELECT 'AMT_GOODS_PRICE', AMT_GOODS_PRICE FROM pm
  UNION ALL SELECT 'SELLERPLACE_AREA', SELLERPLACE_AREA FROM pm
  UNION ALL SELECT 'RATE_DOWN_PAYMENT', RATE_DOWN_PAYMENT FROM pm
  UNION ALL SELECT 'RATE_INTEREST_PRIMARY', RATE_INTEREST_PRIMARY FROM pm
  UNION ALL SELECT 'RATE_INTEREST_PRIVILEGED', RATE_INTEREST_PRIVILEGED FROM pm
  UNION ALL SELECT 'HOUR_APPR_PROCESS_START', HOUR_APPR_PROCESS_START FROM pm
  UNION ALL SELECT 'CNT_PAYMENT', CNT_PAYMENT FROM pm
)
SELECT 'application_train' AS table_name, column_name, median,
       coalesce(median, CASE WHEN column_name LIKE 'EXT_SOURCE_%' THEN 0.5 ELSE 0.0 END) AS fill_value FROM a
UNION ALL
SELECT 'previous_application', column_name, median,
       coalesce(median, CASE WHEN column_name LIKE 'RATE_%' THEN 0.15
                             WHEN column_name IN ('HOUR_APPR_PROCESS_START', 'CNT_PAYMENT') THEN 12.0 ELSE 0.0 END) FROM p
