-- External credits per applicant, lean profile, with each credit's count of months.
WITH sizes AS (
  SELECT SK_ID_BUREAU, CAST(count(MONTHS_BALANCE) AS BIGINT) AS MONTHS_BALANCE_SIZE
  FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU),
c AS (SELECT b.*, s.MONTHS_BALANCE_SIZE FROM bureau b LEFT JOIN sizes s ON b.SK_ID_BUREAU = s.SK_ID_BUREAU)
SELECT SK_ID_CURR,
  avg(DAYS_CREDIT_UPDATE) AS DAYS_CREDIT_UPDATE_MEAN,
  avg(DAYS_CREDIT_ENDDATE) AS DAYS_CREDIT_ENDDATE_MEAN,
  avg(DAYS_CREDIT) AS DAYS_CREDIT_MEAN,
  avg(MONTHS_BALANCE_SIZE) AS MONTHS_BALANCE_SIZE_MEAN,
  avg(AMT_CREDIT_MAX_OVERDUE) AS AMT_CREDIT_MAX_OVERDUE_MEAN,
  avg(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MEAN,
  avg(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MEAN,
  avg(AMT_CREDIT_SUM_OVERDUE) AS AMT_CREDIT_SUM_OVERDUE_MEAN,
  avg(AMT_CREDIT_SUM_LIMIT) AS AMT_CREDIT_SUM_LIMIT_MEAN,
  avg(CREDIT_DAY_OVERDUE) AS CREDIT_DAY_OVERDUE_MEAN,
  avg(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_MEAN,
  var_samp(DAYS_CREDIT) AS DAYS_CREDIT_VAR,
  CAST(sum(MONTHS_BALANCE_SIZE) AS BIGINT) AS MONTHS_BALANCE_SIZE_SUM,
  sum(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_SUM,
  sum(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_SUM,
  sum(AMT_CREDIT_SUM_LIMIT) AS AMT_CREDIT_SUM_LIMIT_SUM,
  max(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_MAX
FROM c WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
