-- Every delivered application with probability 1 - EXT_SOURCE_2 (NULL when missing), its band and advice.
WITH s AS (
  SELECT SK_ID_CURR,
         CASE WHEN EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2) THEN NULL ELSE 1.0 - EXT_SOURCE_2 END AS probability
  FROM application_train
), b AS (
  SELECT SK_ID_CURR, probability,
         CASE WHEN probability IS NULL THEN NULL WHEN probability < 0.3 THEN 'Low'
              WHEN probability < 0.7 THEN 'Medium' ELSE 'High' END AS risk
  FROM s
)
SELECT SK_ID_CURR, probability, risk,
       CASE risk WHEN 'Low' THEN 'approve' WHEN 'Medium' THEN 'review' WHEN 'High' THEN 'decline' END AS advice
FROM b
