-- One row per applicant and month found in any of the three monthly tables.
WITH pos AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE, count(*) AS pos_loans, max(SK_DPD) AS pos_worst_dpd
  FROM (SELECT DISTINCT * FROM pos_cash_balance) GROUP BY ALL),
card AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE, count(*) AS cards, sum(AMT_BALANCE) AS card_balance,
    CAST(sum(AMT_CREDIT_LIMIT_ACTUAL) AS BIGINT) AS card_limit, max(SK_DPD) AS card_worst_dpd
  FROM (SELECT DISTINCT * FROM credit_card_balance) GROUP BY ALL),
owners AS (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL),
outside AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE, count(*) AS external_credits,
    count(*) FILTER (WHERE STATUS LIKE 'dpd%') AS external_past_due
  FROM (SELECT DISTINCT * FROM bureau_balance) JOIN owners USING (SK_ID_BUREAU) GROUP BY ALL),
months AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE FROM pos UNION SELECT SK_ID_CURR, MONTHS_BALANCE FROM card
  UNION SELECT SK_ID_CURR, MONTHS_BALANCE FROM outside)
SELECT m.SK_ID_CURR, m.MONTHS_BALANCE, coalesce(pos_loans, 0) AS pos_loans, pos_worst_dpd,
  coalesce(cards, 0) AS cards, card_balance, card_limit, card_worst_dpd,
  coalesce(external_credits, 0) AS external_credits, coalesce(external_past_due, 0) AS external_past_due
FROM months m
LEFT JOIN pos ON m.SK_ID_CURR IS NOT DISTINCT FROM pos.SK_ID_CURR
  AND m.MONTHS_BALANCE IS NOT DISTINCT FROM pos.MONTHS_BALANCE
LEFT JOIN card ON m.SK_ID_CURR IS NOT DISTINCT FROM card.SK_ID_CURR
  AND m.MONTHS_BALANCE IS NOT DISTINCT FROM card.MONTHS_BALANCE
LEFT JOIN outside ON m.SK_ID_CURR IS NOT DISTINCT FROM outside.SK_ID_CURR
  AND m.MONTHS_BALANCE IS NOT DISTINCT FROM outside.MONTHS_BALANCE
