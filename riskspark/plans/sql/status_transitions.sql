-- Moves of bureau credits between delay statuses from one month to the next.
WITH months AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE, min(coalesce(STATUS, 'X')) AS status
    FROM bureau_balance WHERE MONTHS_BALANCE IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions
    FROM months a JOIN months b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS share FROM moves
