-- Per applicant: minus the latest earlier decision day (missing days count as 0).
SELECT SK_ID_CURR, CAST(-max(coalesce(DAYS_DECISION, 0)) AS BIGINT) AS prev_app_recent_application
FROM previous_application GROUP BY SK_ID_CURR
