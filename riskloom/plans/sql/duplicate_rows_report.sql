-- Rows, distinct rows and exact repeats of every raw table.
WITH c AS (
  SELECT 'application_train' AS table_name, (SELECT count(*) FROM application_train) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS n_distinct
  UNION ALL SELECT 'application_test', (SELECT count(*) FROM application_test), (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test))
  UNION ALL SELECT 'bureau', (SELECT count(*) FROM bureau), (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau))
  UNION ALL SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance), (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance))
  UNION ALL SELECT 'previous_application', (SELECT count(*) FROM previous_application), (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application))
  UNION ALL SELECT 'pos_cash_balance', (SELECT count(*) FROM pos_cash_balance), (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance))
  UNION ALL SELECT 'installments_payments', (SELECT count(*) FROM installments_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments))
  UNION ALL SELECT 'credit_card_balance', (SELECT count(*) FROM credit_card_balance), (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)))
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct AS BIGINT) AS n_distinct,
  CAST(n_rows - n_distinct AS BIGINT) AS n_repeated
FROM c
