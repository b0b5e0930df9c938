-- Earlier applications per applicant, lean profile: placeholder 365243 removed from numbers first.
WITH p AS (
  SELECT SK_ID_CURR,
    NULLIF(HOUR_APPR_PROCESS_START, 365243) AS HOUR_APPR_PROCESS_START,
    NULLIF(RATE_DOWN_PAYMENT, 365243) AS RATE_DOWN_PAYMENT,
    NULLIF(DAYS_DECISION, 365243) AS DAYS_DECISION,
    NULLIF(CNT_PAYMENT, 365243) AS CNT_PAYMENT,
    NULLIF(AMT_ANNUITY, 365243) AS AMT_ANNUITY,
    NULLIF(AMT_APPLICATION, 365243) AS AMT_APPLICATION,
    NULLIF(AMT_CREDIT, 365243) AS AMT_CREDIT,
    NULLIF(AMT_DOWN_PAYMENT, 365243) AS AMT_DOWN_PAYMENT,
    NULLIF(AMT_GOODS_PRICE, 365243) AS AMT_GOODS_PRICE
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL),
r AS (SELECT *, AMT_CREDIT / NULLIF(AMT_APPLICATION, 0) AS CREDIT_APP_PERCENT FROM p)
SELECT SK_ID_CURR,
  avg(CREDIT_APP_PERCENT) AS CREDIT_APP_PERCENT_MEAN,
  avg(HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START_MEAN,
  avg(RATE_DOWN_PAYMENT) AS RATE_DOWN_PAYMENT_MEAN,
  avg(DAYS_DECISION) AS DAYS_DECISION_MEAN,
  avg(CNT_PAYMENT) AS CNT_PAYMENT_MEAN,
  avg(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MEAN,
  avg(AMT_APPLICATION) AS AMT_APPLICATION_MEAN,
  avg(AMT_CREDIT) AS AMT_CREDIT_MEAN,
  avg(AMT_DOWN_PAYMENT) AS AMT_DOWN_PAYMENT_MEAN,
  avg(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE_MEAN,
  max(CREDIT_APP_PERCENT) AS CREDIT_APP_PERCENT_MAX,
  max(HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START_MAX,
  max(RATE_DOWN_PAYMENT) AS RATE_DOWN_PAYMENT_MAX,
  max(DAYS_DECISION) AS DAYS_DECISION_MAX,
  max(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MAX,
  max(AMT_APPLICATION) AS AMT_APPLICATION_MAX,
  max(AMT_CREDIT) AS AMT_CREDIT_MAX,
  max(AMT_DOWN_PAYMENT) AS AMT_DOWN_PAYMENT_MAX,
  max(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE_MAX,
  sum(CNT_PAYMENT) AS CNT_PAYMENT_SUM
FROM r GROUP BY SK_ID_CURR
