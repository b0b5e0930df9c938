-- Rows per applicant in every history table.
WITH people AS (
  SELECT SK_ID_CURR, true AS labelled FROM application_train
  UNION ALL SELECT SK_ID_CURR, false FROM application_test),
b AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY SK_ID_CURR),
m AS (SELECT b.SK_ID_CURR, count(*) AS n FROM bureau b JOIN bureau_balance bb
      ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU GROUP BY b.SK_ID_CURR),
p AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY SK_ID_CURR),
pc AS (SELECT SK_ID_CURR, count(*) AS n FROM pos_cash_balance GROUP BY SK_ID_CURR),
i AS (SELECT SK_ID_CURR, count(*) AS n FROM installments_payments GROUP BY SK_ID_CURR),
c AS (SELECT SK_ID_CURR, count(*) AS n FROM credit_card_balance GROUP BY SK_ID_CURR)
SELECT people.SK_ID_CURR, people.labelled,
  CAST(coalesce(b.n, 0) AS BIGINT) AS n_bureau,
  CAST(coalesce(m.n, 0) AS BIGINT) AS n_bureau_months,
  CAST(coalesce(p.n, 0) AS BIGINT) AS n_previous,
  CAST(coalesce(pc.n, 0) AS BIGINT) AS n_pos,
  CAST(coalesce(i.n, 0) AS BIGINT) AS n_instalments,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n_card
FROM people
LEFT JOIN b ON people.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN m ON people.SK_ID_CURR = m.SK_ID_CURR
LEFT JOIN p ON people.SK_ID_CURR = p.SK_ID_CURR
LEFT JOIN pc ON people.SK_ID_CURR = pc.SK_ID_CURR
LEFT JOIN i ON people.SK_ID_CURR = i.SK_ID_CURR
LEFT JOIN c ON people.SK_ID_CURR = c.SK_ID_CURR
