-- Underpaid instalments per applicant after combining partial payments.
WITH inst AS (
  SELECT SK_ID_CURR, max(AMT_INSTALMENT) AS due, coalesce(sum(AMT_PAYMENT), 0.0) AS paid
  FROM installments_payments
  GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER),
s AS (SELECT SK_ID_CURR, CASE WHEN due - paid > 0 THEN due - paid ELSE 0.0 END AS shortfall FROM inst)
SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n_instalments,
  CAST(count(*) FILTER (WHERE shortfall > 0) AS BIGINT) AS n_short,
  sum(shortfall) AS total_shortfall
FROM s GROUP BY SK_ID_CURR
