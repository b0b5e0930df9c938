-- Refused earlier applications by rejection reason.
WITH r AS (SELECT * FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Refused'),
per AS (SELECT CODE_REJECT_REASON, CAST(count(*) AS BIGINT) AS n_refused,
               CAST(count(DISTINCT SK_ID_CURR) AS BIGINT) AS n_applicants
        FROM r GROUP BY CODE_REJECT_REASON)
SELECT CODE_REJECT_REASON, n_refused, n_applicants, n_refused / sum(n_refused) OVER () AS share FROM per
