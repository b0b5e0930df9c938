-- Default rate for every value (and NULL) of every text column of labelled applications.
WITH long AS (
  SELECT TARGET, column_name, value FROM (
    SELECT TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE,
           NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE,
           WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE FROM application_train)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR,
    FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS,
    NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE)))
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS n_default,
  count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate
FROM long GROUP BY column_name, value
