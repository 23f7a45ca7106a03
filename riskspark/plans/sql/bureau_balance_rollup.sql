-- Per applicant: credits with months, month rows and month rows per status, via each credit's bureau row.
WITH owners AS (SELECT SK_ID_BUREAU, min(SK_ID_CURR) AS SK_ID_CURR FROM bureau GROUP BY SK_ID_BUREAU),
bb AS (SELECT SK_ID_BUREAU, coalesce(STATUS, 'X') AS STATUS FROM bureau_balance)
SELECT o.SK_ID_CURR,
       CAST(count(DISTINCT bb.SK_ID_BUREAU) AS BIGINT) AS bb_credits_with_history,
       CAST(count(*) AS BIGINT) AS bb_months,
       CAST(count(*) FILTER (WHERE STATUS = 'C') AS BIGINT) AS bb_months_status_C,
       CAST(count(*) FILTER (WHERE STATUS = 'X') AS BIGINT) AS bb_months_status_X,
       CAST(count(*) FILTER (WHERE STATUS = '0') AS BIGINT) AS bb_months_status_0,
       CAST(count(*) FILTER (WHERE STATUS = '1') AS BIGINT) AS bb_months_status_1,
       CAST(count(*) FILTER (WHERE STATUS = '2') AS BIGINT) AS bb_months_status_2,
       CAST(count(*) FILTER (WHERE STATUS = '3') AS BIGINT) AS bb_months_status_3,
       CAST(count(*) FILTER (WHERE STATUS = '4') AS BIGINT) AS bb_months_status_4,
       CAST(count(*) FILTER (WHERE STATUS = '5') AS BIGINT) AS bb_months_status_5
FROM bb JOIN owners o USING (SK_ID_BUREAU)
GROUP BY o.SK_ID_CURR
