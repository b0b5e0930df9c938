-- Payments, late payments, worst lateness and amount paid per earlier loan.
SELECT SK_ID_PREV, SK_ID_CURR,
  CAST(count(*) AS BIGINT) AS n_payments,
  CAST(count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS BIGINT) AS n_late,
  max(greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0.0))
    FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL) AS max_days_late,
  sum(AMT_PAYMENT) AS amt_paid
FROM installments_payments GROUP BY SK_ID_PREV, SK_ID_CURR
