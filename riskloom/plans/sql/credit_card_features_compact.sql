-- Card balance rows per applicant.
SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS CREDIT_CARD_COUNT
FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
