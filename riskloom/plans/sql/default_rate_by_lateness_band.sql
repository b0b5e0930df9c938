-- Default rate of labelled applicants by worst instalment lateness band.
WITH w AS (
  SELECT SK_ID_CURR, max(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT
                              WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT <= 0 THEN 0.0 END) AS worst
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
b AS (
  SELECT a.TARGET, CASE WHEN w.worst IS NULL THEN 'none' WHEN w.worst <= 0 THEN 'on_time'
    WHEN w.worst <= 30 THEN '1_30' WHEN w.worst <= 90 THEN '31_90' ELSE 'over_90' END AS band
  FROM application_train a LEFT JOIN w ON a.SK_ID_CURR = w.SK_ID_CURR)
SELECT band, CAST(count(*) AS BIGINT) AS n_applicants,
  CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS n_default,
  count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate
FROM b GROUP BY band
