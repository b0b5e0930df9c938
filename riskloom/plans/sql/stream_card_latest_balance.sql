-- Final state of the card stream: each card's newest month; ties in month are broken by the
-- carried fields in order, greatest first.
WITH ranked AS (
  SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL,
    NAME_CONTRACT_STATUS,
    row_number() OVER (PARTITION BY SK_ID_PREV
                       ORDER BY MONTHS_BALANCE DESC, SK_ID_CURR DESC NULLS LAST,
                                AMT_BALANCE DESC NULLS LAST, AMT_CREDIT_LIMIT_ACTUAL DESC NULLS LAST,
                                NAME_CONTRACT_STATUS DESC NULLS LAST) AS rn
  FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL AND MONTHS_BALANCE IS NOT NULL)
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE AS latest_month, AMT_BALANCE,
  AMT_CREDIT_LIMIT_ACTUAL, NAME_CONTRACT_STATUS
FROM ranked WHERE rn = 1
