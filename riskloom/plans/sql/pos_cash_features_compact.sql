-- Point-of-sale and cash balances per applicant, lean profile.
SELECT SK_ID_CURR,
  avg(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN,
  avg(SK_DPD) AS SK_DPD_MEAN,
  avg(SK_DPD_DEF) AS SK_DPD_DEF_MEAN,
  max(SK_DPD_DEF) AS SK_DPD_DEF_MAX,
  max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
  max(SK_DPD) AS SK_DPD_MAX,
  CAST(count(*) AS BIGINT) AS POS_COUNT
FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
