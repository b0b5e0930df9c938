-- Count of the "no date" placeholder 365243 in each DAYS_ column, where it occurs.
WITH cols AS (
  SELECT 'application_train' AS table_name, column_name, value FROM (
    SELECT DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, DAYS_LAST_PHONE_CHANGE FROM application_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, DAYS_LAST_PHONE_CHANGE))
  UNION ALL SELECT 'application_test', column_name, value FROM (
    SELECT DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, DAYS_LAST_PHONE_CHANGE FROM application_test)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, DAYS_LAST_PHONE_CHANGE))
  UNION ALL SELECT 'bureau', column_name, value FROM (
    SELECT DAYS_CREDIT, DAYS_CREDIT_ENDDATE, DAYS_ENDDATE_FACT, DAYS_CREDIT_UPDATE FROM bureau)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (DAYS_CREDIT, DAYS_CREDIT_ENDDATE, DAYS_ENDDATE_FACT, DAYS_CREDIT_UPDATE))
  UNION ALL SELECT 'previous_application', column_name, value FROM (
    SELECT DAYS_DECISION, DAYS_FIRST_DRAWING, DAYS_FIRST_DUE, DAYS_LAST_DUE_1ST_VERSION, DAYS_LAST_DUE, DAYS_TERMINATION FROM previous_application)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (DAYS_DECISION, DAYS_FIRST_DRAWING, DAYS_FIRST_DUE, DAYS_LAST_DUE_1ST_VERSION, DAYS_LAST_DUE, DAYS_TERMINATION))
  UNION ALL SELECT 'installments_payments', column_name, value FROM (
    SELECT DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT FROM installments_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT))),
per AS (SELECT table_name, column_name, count(*) FILTER (WHERE value = 365243) AS n_sentinel, count(*) AS n_rows
        FROM cols GROUP BY table_name, column_name)
SELECT table_name, column_name, CAST(n_sentinel AS BIGINT) AS n_sentinel, CAST(n_rows AS BIGINT) AS n_rows,
  n_sentinel / n_rows AS share
FROM per WHERE n_sentinel > 0
