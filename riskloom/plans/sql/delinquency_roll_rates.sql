-- Moves of external credits between statuses in directly following months.
WITH months AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
counts AS (
  SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS n_transitions
  FROM months a JOIN months b
    ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
  GROUP BY ALL)
SELECT from_status, to_status, n_transitions,
  n_transitions / sum(n_transitions) OVER (PARTITION BY from_status) AS share
FROM counts
