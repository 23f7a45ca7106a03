-- Per applicant: most frequent payment type and channel of earlier applications; ties to the lowest value.
WITH p AS (
  SELECT SK_ID_CURR, coalesce(NAME_PAYMENT_TYPE, 'Unknown') AS pay, coalesce(CHANNEL_TYPE, 'Unknown') AS channel
  FROM previous_application
), pay AS (
  SELECT SK_ID_CURR, pay AS v, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY count(*) DESC, pay) AS r
  FROM p GROUP BY SK_ID_CURR, pay
), ch AS (
  SELECT SK_ID_CURR, channel AS v, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY count(*) DESC, channel) AS r
  FROM p GROUP BY SK_ID_CURR, channel
)
SELECT pay.SK_ID_CURR, pay.v AS prev_app_preferred_payment_type, ch.v AS prev_app_preferred_channel
FROM pay JOIN ch ON pay.SK_ID_CURR = ch.SK_ID_CURR AND ch.r = 1
WHERE pay.r = 1
