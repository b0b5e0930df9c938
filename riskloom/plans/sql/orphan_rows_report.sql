-- Child rows whose non-NULL parent key is missing from the parent table, per link.
WITH applicants AS (SELECT SK_ID_CURR AS k FROM application_train UNION SELECT SK_ID_CURR FROM application_test),
credits AS (SELECT DISTINCT SK_ID_BUREAU AS k FROM bureau),
earlier AS (SELECT DISTINCT SK_ID_PREV AS k FROM previous_application),
links AS (
  SELECT 'bureau_balance' AS child_table, 'SK_ID_BUREAU' AS key_column, SK_ID_BUREAU AS k,
         SK_ID_BUREAU IS NOT NULL AND SK_ID_BUREAU NOT IN (SELECT k FROM credits WHERE k IS NOT NULL) AS orphan FROM bureau_balance
  UNION ALL SELECT 'bureau', 'SK_ID_CURR', SK_ID_CURR, SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM applicants WHERE k IS NOT NULL) FROM bureau
  UNION ALL SELECT 'previous_application', 'SK_ID_CURR', SK_ID_CURR, SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM applicants WHERE k IS NOT NULL) FROM previous_application
  UNION ALL SELECT 'pos_cash_balance', 'SK_ID_CURR', SK_ID_CURR, SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM applicants WHERE k IS NOT NULL) FROM pos_cash_balance
  UNION ALL SELECT 'installments_payments', 'SK_ID_CURR', SK_ID_CURR, SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM applicants WHERE k IS NOT NULL) FROM installments_payments
  UNION ALL SELECT 'credit_card_balance', 'SK_ID_CURR', SK_ID_CURR, SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM applicants WHERE k IS NOT NULL) FROM credit_card_balance
  UNION ALL SELECT 'pos_cash_balance', 'SK_ID_PREV', SK_ID_PREV, SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM earlier WHERE k IS NOT NULL) FROM pos_cash_balance
  UNION ALL SELECT 'installments_payments', 'SK_ID_PREV', SK_ID_PREV, SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM earlier WHERE k IS NOT NULL) FROM installments_payments
  UNION ALL SELECT 'credit_card_balance', 'SK_ID_PREV', SK_ID_PREV, SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM earlier WHERE k IS NOT NULL) FROM credit_card_balance)
SELECT child_table, key_column, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS n_orphan_rows,
  CAST(count(DISTINCT k) FILTER (WHERE orphan) AS BIGINT) AS n_orphan_keys
FROM links GROUP BY child_table, key_column
