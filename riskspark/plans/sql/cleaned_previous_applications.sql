-- Earlier applications: text as Unknown, amounts and rates median-filled (or fallbacks), days 0.
WITH m AS (
  SELECT median(CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS m_AMT_ANNUITY,
         median(CASE WHEN isnan(CAST(AMT_APPLICATION AS DOUBLE)) THEN NULL ELSE CAST(AMT_APPLICATION AS DOUBLE) END) AS m_AMT_APPLICATION,
         median(CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS m_AMT_CREDIT,
         median(CASE WHEN isnan(CAST(AMT_DOWN_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DOWN_PAYMENT AS DOUBLE) END) AS m_AMT_DOWN_PAYMENT,
         median(CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS m_AMT_GOODS_PRICE,
         median(CASE WHEN isnan(CAST(SELLERPLACE_AREA AS DOUBLE)) THEN NULL ELSE CAST(SELLERPLACE_AREA AS DOUBLE) END) AS m_SELLERPLACE_AREA,
         median(CASE WHEN isnan(CAST(RATE_DOWN_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(RATE_DOWN_PAYMENT AS DOUBLE) END) AS m_RATE_DOWN_PAYMENT,
         median(CASE WHEN isnan(CAST(RATE_INTEREST_PRIMARY AS DOUBLE)) THEN NULL ELSE CAST(RATE_INTEREST_PRIMARY AS DOUBLE) END) AS m_RATE_INTEREST_PRIMARY,
         median(CASE WHEN isnan(CAST(RATE_INTEREST_PRIVILEGED AS DOUBLE)) THEN NULL ELSE CAST(RATE_INTEREST_PRIVILEGED AS DOUBLE) END) AS m_RATE_INTEREST_PRIVILEGED,
         median(CASE WHEN isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN NULL ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END) AS m_HOUR_APPR_PROCESS_START,
         median(CASE WHEN isnan(CAST(CNT_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_PAYMENT AS DOUBLE) END) AS m_CNT_PAYMENT
  FROM previous_application
)
SELECT CAST(SK_ID_PREV AS BIGINT) AS SK_ID_PREV,
       CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR,
       coalesce(NAME_CONTRACT_TYPE, 'Unknown') AS NAME_CONTRACT_TYPE,
       coalesce(CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END, coalesce(m_AMT_ANNUITY, 0.0)) AS AMT_ANNUITY,
       coalesce(CASE WHEN isnan(CAST(AMT_APPLICATION AS DOUBLE)) THEN NULL ELSE CAST(AMT_APPLICATION AS DOUBLE) END, coalesce(m_AMT_APPLICATION, 0.0)) AS AMT_APPLICATION,
       coalesce(CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END, coalesce(m_AMT_CREDIT, 0.0)) AS AMT_CREDIT,
       coalesce(CASE WHEN isnan(CAST(AMT_DOWN_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(AMT_DOWN_PAYMENT AS DOUBLE) END, coalesce(m_AMT_DOWN_PAYMENT, 0.0)) AS AMT_DOWN_PAYMENT,
       coalesce(CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END, coalesce(m_AMT_GOODS_PRICE, 0.0)) AS AMT_GOODS_PRICE,
       coalesce(WEEKDAY_APPR_PROCESS_START, 'Unknown') AS WEEKDAY_APPR_PROCESS_START,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) THEN NULL ELSE CAST(HOUR_APPR_PROCESS_START AS DOUBLE) END, coalesce(m_HOUR_APPR_PROCESS_START, 12.0))) AS BIGINT) AS HOUR_APPR_PROCESS_START,
       FLAG_LAST_APPL_PER_CONTRACT,
       NFLAG_LAST_APPL_IN_DAY,
       coalesce(CASE WHEN isnan(CAST(RATE_DOWN_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(RATE_DOWN_PAYMENT AS DOUBLE) END, coalesce(m_RATE_DOWN_PAYMENT, 0.15)) AS RATE_DOWN_PAYMENT,
       coalesce(CASE WHEN isnan(CAST(RATE_INTEREST_PRIMARY AS DOUBLE)) THEN NULL ELSE CAST(RATE_INTEREST_PRIMARY AS DOUBLE) END, coalesce(m_RATE_INTEREST_PRIMARY, 0.15)) AS RATE_INTEREST_PRIMARY,
       coalesce(CASE WHEN isnan(CAST(RATE_INTEREST_PRIVILEGED AS DOUBLE)) THEN NULL ELSE CAST(RATE_INTEREST_PRIVILEGED AS DOUBLE) END, coalesce(m_RATE_INTEREST_PRIVILEGED, 0.15)) AS RATE_INTEREST_PRIVILEGED,
       coalesce(NAME_CASH_LOAN_PURPOSE, 'Unknown') AS NAME_CASH_LOAN_PURPOSE,
       coalesce(NAME_CONTRACT_STATUS, 'Unknown') AS NAME_CONTRACT_STATUS,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_DECISION AS DOUBLE)) THEN NULL ELSE CAST(DAYS_DECISION AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_DECISION,
       coalesce(NAME_PAYMENT_TYPE, 'Unknown') AS NAME_PAYMENT_TYPE,
       coalesce(CODE_REJECT_REASON, 'Unknown') AS CODE_REJECT_REASON,
       coalesce(NAME_TYPE_SUITE, 'Unknown') AS NAME_TYPE_SUITE,
       coalesce(NAME_CLIENT_TYPE, 'Unknown') AS NAME_CLIENT_TYPE,
       coalesce(NAME_GOODS_CATEGORY, 'Unknown') AS NAME_GOODS_CATEGORY,
       coalesce(NAME_PORTFOLIO, 'Unknown') AS NAME_PORTFOLIO,
       coalesce(NAME_PRODUCT_TYPE, 'Unknown') AS NAME_PRODUCT_TYPE,
       coalesce(CHANNEL_TYPE, 'Unknown') AS CHANNEL_TYPE,
       coalesce(CASE WHEN isnan(CAST(SELLERPLACE_AREA AS DOUBLE)) THEN NULL ELSE CAST(SELLERPLACE_AREA AS DOUBLE) END, coalesce(m_SELLERPLACE_AREA, 0.0)) AS SELLERPLACE_AREA,
       coalesce(NAME_SELLER_INDUSTRY, 'Unknown') AS NAME_SELLER_INDUSTRY,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(CNT_PAYMENT AS DOUBLE)) THEN NULL ELSE CAST(CNT_PAYMENT AS DOUBLE) END, coalesce(m_CNT_PAYMENT, 12.0))) AS BIGINT) AS CNT_PAYMENT,
       coalesce(NAME_YIELD_GROUP, 'Unknown') AS NAME_YIELD_GROUP,
       coalesce(PRODUCT_COMBINATION, 'Unknown') AS PRODUCT_COMBINATION,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_FIRST_DRAWING AS DOUBLE)) THEN NULL ELSE CAST(DAYS_FIRST_DRAWING AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_FIRST_DRAWING,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_FIRST_DUE AS DOUBLE)) THEN NULL ELSE CAST(DAYS_FIRST_DUE AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_FIRST_DUE,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_LAST_DUE_1ST_VERSION AS DOUBLE)) THEN NULL ELSE CAST(DAYS_LAST_DUE_1ST_VERSION AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_LAST_DUE_1ST_VERSION,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_LAST_DUE AS DOUBLE)) THEN NULL ELSE CAST(DAYS_LAST_DUE AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_LAST_DUE,
       CAST(trunc(coalesce(CASE WHEN isnan(CAST(DAYS_TERMINATION AS DOUBLE)) THEN NULL ELSE CAST(DAYS_TERMINATION AS DOUBLE) END, 0.0)) AS BIGINT) AS DAYS_TERMINATION,
       NFLAG_INSURED_ON_APPROVAL
FROM previous_application, m
