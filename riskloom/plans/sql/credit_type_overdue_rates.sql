-- Overdue frequency and amount of external credits by type and activity.
SELECT CREDIT_TYPE, CREDIT_ACTIVE,
  CAST(count(*) AS BIGINT) AS n_credits,
  CAST(count(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS BIGINT) AS n_overdue,
  count(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) / count(*) AS overdue_rate,
  coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0.0) AS overdue_amount
FROM bureau GROUP BY CREDIT_TYPE, CREDIT_ACTIVE
