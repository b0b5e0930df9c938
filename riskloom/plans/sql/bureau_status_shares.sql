-- Monthly statuses per applicant across all external credits.
WITH j AS (
  SELECT b.SK_ID_CURR, bb.STATUS FROM bureau_balance bb JOIN bureau b ON bb.SK_ID_BUREAU = b.SK_ID_BUREAU),
per AS (SELECT SK_ID_CURR, STATUS, CAST(count(*) AS BIGINT) AS n_months FROM j GROUP BY SK_ID_CURR, STATUS)
SELECT SK_ID_CURR, STATUS, n_months,
  n_months / sum(n_months) OVER (PARTITION BY SK_ID_CURR) AS share
FROM per
