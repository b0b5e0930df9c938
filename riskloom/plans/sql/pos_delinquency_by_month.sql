-- Point-of-sale and cash delinquency by balance month.
SELECT MONTHS_BALANCE,
  CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS n_contracts,
  count(*) FILTER (WHERE SK_DPD > 0) / NULLIF(count(SK_DPD), 0) AS share_dpd,
  avg(SK_DPD) AS mean_dpd
FROM pos_cash_balance GROUP BY MONTHS_BALANCE
