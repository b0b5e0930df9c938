-- Open external debt against declared income for every applicant.
WITH debt AS (
  SELECT SK_ID_CURR, sum(AMT_CREDIT_SUM_DEBT) AS d FROM bureau
  WHERE CREDIT_ACTIVE = 'Active' GROUP BY SK_ID_CURR),
people AS (
  SELECT SK_ID_CURR, AMT_INCOME_TOTAL FROM application_train
  UNION ALL SELECT SK_ID_CURR, AMT_INCOME_TOTAL FROM application_test)
SELECT p.SK_ID_CURR, p.AMT_INCOME_TOTAL AS income, coalesce(debt.d, 0.0) AS active_debt,
  coalesce(debt.d, 0.0) / NULLIF(p.AMT_INCOME_TOTAL, 0) AS debt_to_income
FROM people p LEFT JOIN debt ON p.SK_ID_CURR = debt.SK_ID_CURR
