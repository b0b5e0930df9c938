-- Final state of the latest-status stream: each credit's newest month and, among rows of that
-- month, the greatest status.
WITH ranked AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE, STATUS,
    row_number() OVER (PARTITION BY SK_ID_BUREAU
                       ORDER BY MONTHS_BALANCE DESC, STATUS DESC NULLS LAST) AS rn
  FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL AND MONTHS_BALANCE IS NOT NULL)
SELECT SK_ID_BUREAU, MONTHS_BALANCE AS latest_month, STATUS FROM ranked WHERE rn = 1
