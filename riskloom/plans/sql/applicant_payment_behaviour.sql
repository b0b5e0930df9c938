-- Every applicant, labelled or not, with the rich instalment rollup attached.
WITH r AS (
  SELECT SK_ID_CURR, NUM_INSTALMENT_VERSION, AMT_PAYMENT, AMT_INSTALMENT,
         AMT_PAYMENT / NULLIF(AMT_INSTALMENT, 0) AS pp,
         CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT
              WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT <= 0 THEN 0.0 END AS dpd,
         CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT
              WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT <= 0 THEN 0.0 END AS dbd
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL),
agg AS (
  SELECT SK_ID_CURR,
    avg(pp) AS INSTALL_PAYMENT_PAYMENT_PERCENTAGE_MEAN,
    var_samp(pp) AS INSTALL_PAYMENT_PAYMENT_PERCENTAGE_VAR,
    avg(dpd) AS INSTALL_PAYMENT_DAYS_PAST_DUE_MEAN,
    max(dpd) AS INSTALL_PAYMENT_DAYS_PAST_DUE_MAX,
    avg(dbd) AS INSTALL_PAYMENT_DAYS_BEFORE_DUE_MEAN,
    max(dbd) AS INSTALL_PAYMENT_DAYS_BEFORE_DUE_MAX,
    CAST(count(DISTINCT NUM_INSTALMENT_VERSION) AS BIGINT) AS INSTALL_PAYMENT_NUM_INSTALMENT_VERSION_NUNIQUE,
    max(AMT_PAYMENT) AS INSTALL_PAYMENT_AMT_PAYMENT_MAX,
    min(AMT_PAYMENT) AS INSTALL_PAYMENT_AMT_PAYMENT_MIN,
    avg(AMT_PAYMENT) AS INSTALL_PAYMENT_AMT_PAYMENT_MEAN,
    coalesce(sum(AMT_PAYMENT), 0.0) AS INSTALL_PAYMENT_AMT_PAYMENT_SUM,
    max(AMT_INSTALMENT) AS INSTALL_PAYMENT_AMT_INSTALMENT_MAX,
    avg(AMT_INSTALMENT) AS INSTALL_PAYMENT_AMT_INSTALMENT_MEAN,
    coalesce(sum(AMT_INSTALMENT), 0.0) AS INSTALL_PAYMENT_AMT_INSTALMENT_SUM,
    CAST(count(*) AS BIGINT) AS INSTALL_COUNT
  FROM r GROUP BY SK_ID_CURR),
applicants AS (
  SELECT SK_ID_CURR, TARGET FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, CAST(NULL AS INTEGER) AS TARGET FROM application_test)
SELECT a.SK_ID_CURR, a.TARGET, agg.* EXCLUDE (SK_ID_CURR)
FROM applicants a LEFT JOIN agg ON a.SK_ID_CURR = agg.SK_ID_CURR
