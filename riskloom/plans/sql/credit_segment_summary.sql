-- External credits per applicant: counts by activity, open debt, worst overdue.
SELECT SK_ID_CURR,
  CAST(count(*) AS BIGINT) AS n_credits,
  CAST(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BIGINT) AS n_active,
  CAST(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS BIGINT) AS n_closed,
  sum(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS active_debt,
  max(CREDIT_DAY_OVERDUE) AS max_day_overdue
FROM bureau GROUP BY SK_ID_CURR
