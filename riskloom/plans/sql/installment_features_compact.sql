-- Instalment rollup per applicant, lean profile.
WITH r AS (
  SELECT SK_ID_CURR, NUM_INSTALMENT_VERSION, AMT_PAYMENT, AMT_INSTALMENT,
         AMT_PAYMENT / NULLIF(AMT_INSTALMENT, 0) AS pp,
         CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0.0 END AS dpd,
         CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0.0 END AS dbd
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL)
SELECT SK_ID_CURR,
  avg(pp) AS PAYMENT_PERCENTAGE_MEAN,
  var_samp(pp) AS PAYMENT_PERCENTAGE_VARIANCE,
  avg(dpd) AS DAYS_PAST_DUE_MEAN,
  avg(NUM_INSTALMENT_VERSION) AS NUM_INSTALMENT_VERSION_MEAN,
  avg(AMT_PAYMENT) AS AMT_PAYMENT_MEAN,
  avg(AMT_INSTALMENT) AS AMT_INSTALMENT_MEAN,
  max(dpd) AS DAYS_PAST_DUE_MAX,
  max(dbd) AS DAYS_BEFORE_DUE_MAX,
  max(AMT_PAYMENT) AS AMT_PAYMENT_MAX,
  max(AMT_INSTALMENT) AS AMT_INSTALMENT_MAX,
  sum(AMT_PAYMENT) AS AMT_PAYMENT_SUM,
  sum(AMT_INSTALMENT) AS AMT_INSTALMENT_SUM,
  min(AMT_PAYMENT) AS AMT_PAYMENT_MIN,
  CAST(count(DISTINCT NUM_INSTALMENT_VERSION) AS BIGINT) AS NUM_INSTALMENT_VERSION_COUNT,
  CAST(count(*) AS BIGINT) AS INSTALL_COUNT
FROM r GROUP BY SK_ID_CURR
