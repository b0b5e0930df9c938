-- Earlier applications per applicant: decisions, approval rate, latest decision.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR
           ORDER BY DAYS_DECISION DESC NULLS LAST, SK_ID_PREV DESC NULLS LAST) AS rn
  FROM previous_application),
agg AS (
  SELECT SK_ID_CURR,
    CAST(count(*) AS BIGINT) AS n_applications,
    CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS BIGINT) AS n_approved,
    CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS BIGINT) AS n_refused,
    max(DAYS_DECISION) AS last_decision_days
  FROM previous_application GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.n_applications, a.n_approved, a.n_refused,
  a.n_approved / a.n_applications AS approval_rate,
  a.last_decision_days,
  CASE WHEN a.last_decision_days IS NOT NULL THEN r.NAME_CONTRACT_STATUS END AS last_status
FROM agg a LEFT JOIN ranked r
  ON a.SK_ID_CURR IS NOT DISTINCT FROM r.SK_ID_CURR AND r.rn = 1
