-- Card limit utilisation per applicant over usable months.
WITH u AS (
  SELECT SK_ID_CURR,
    AMT_BALANCE IS NOT NULL AND AMT_CREDIT_LIMIT_ACTUAL IS NOT NULL AND AMT_CREDIT_LIMIT_ACTUAL <> 0 AS usable,
    AMT_BALANCE / NULLIF(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE), 0) AS util
  FROM credit_card_balance)
SELECT SK_ID_CURR, CAST(count(*) FILTER (WHERE usable) AS BIGINT) AS n_months,
  avg(util) FILTER (WHERE usable) AS mean_utilisation,
  max(util) FILTER (WHERE usable) AS max_utilisation
FROM u GROUP BY SK_ID_CURR
