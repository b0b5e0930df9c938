-- Final state of the POS and cash delinquency stream: the batch aggregate per applicant.
SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n_rows, max(SK_DPD) AS max_dpd,
  max(SK_DPD_DEF) AS max_dpd_def
FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
