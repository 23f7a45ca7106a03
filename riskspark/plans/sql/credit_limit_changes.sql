-- Per applicant: month-over-month limit rises, cuts and net change within each card.
WITH c AS (
  SELECT SK_ID_CURR, SK_ID_PREV, coalesce(MONTHS_BALANCE, 0) AS m,
         coalesce(CASE WHEN isnan(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) END, 0.0) AS lim
  FROM credit_card_balance
), s AS (
  SELECT SK_ID_CURR, lim - lag(lim) OVER (PARTITION BY SK_ID_CURR, SK_ID_PREV ORDER BY m) AS step FROM c
)
SELECT SK_ID_CURR,
       CAST(count(*) FILTER (WHERE step > 0) AS BIGINT) AS cc_limit_increases,
       CAST(count(*) FILTER (WHERE step < 0) AS BIGINT) AS cc_limit_decreases,
       coalesce(sum(step), 0.0) AS cc_limit_net_change
FROM s GROUP BY SK_ID_CURR
