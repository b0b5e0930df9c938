-- Default rate of labelled applicants with and without rows in each history table.
WITH hist AS (
  SELECT 'bureau' AS table_name, SK_ID_CURR FROM bureau
  UNION SELECT 'previous_application', SK_ID_CURR FROM previous_application
  UNION SELECT 'pos_cash_balance', SK_ID_CURR FROM pos_cash_balance
  UNION SELECT 'installments_payments', SK_ID_CURR FROM installments_payments
  UNION SELECT 'credit_card_balance', SK_ID_CURR FROM credit_card_balance),
tables AS (SELECT DISTINCT table_name FROM (VALUES ('bureau'), ('previous_application'),
  ('pos_cash_balance'), ('installments_payments'), ('credit_card_balance')) v(table_name)),
flagged AS (
  SELECT t.table_name, a.TARGET,
    EXISTS (SELECT 1 FROM hist h WHERE h.table_name = t.table_name AND h.SK_ID_CURR = a.SK_ID_CURR) AS has_history
  FROM application_train a, tables t)
SELECT table_name, has_history, CAST(count(*) AS BIGINT) AS n_applicants,
  CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS n_default,
  count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate
FROM flagged GROUP BY table_name, has_history
