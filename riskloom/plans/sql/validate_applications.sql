-- One row per application row and broken rule.
WITH train AS (SELECT 'application_train' AS table_name, SK_ID_CURR, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY,
                      DAYS_EMPLOYED, TARGET, true AS labelled FROM application_train),
test AS (SELECT 'application_test' AS table_name, SK_ID_CURR, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY,
                DAYS_EMPLOYED, CAST(NULL AS INTEGER) AS TARGET, false AS labelled FROM application_test),
rows AS (
  SELECT t.*, t.SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL) AS both_tables FROM train t
  UNION ALL
  SELECT t.*, t.SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL) FROM test t)
SELECT table_name, SK_ID_CURR, 'gender_unknown' AS rule FROM rows WHERE CODE_GENDER IS NULL OR CODE_GENDER NOT IN ('M', 'F')
UNION ALL SELECT table_name, SK_ID_CURR, 'own_car_unmapped' FROM rows WHERE FLAG_OWN_CAR IS NULL OR FLAG_OWN_CAR NOT IN ('Y', 'N')
UNION ALL SELECT table_name, SK_ID_CURR, 'own_realty_unmapped' FROM rows WHERE FLAG_OWN_REALTY IS NULL OR FLAG_OWN_REALTY NOT IN ('Y', 'N')
UNION ALL SELECT table_name, SK_ID_CURR, 'employed_sentinel' FROM rows WHERE DAYS_EMPLOYED = 365243
UNION ALL SELECT table_name, SK_ID_CURR, 'key_in_both' FROM rows WHERE coalesce(both_tables, false)
UNION ALL SELECT table_name, SK_ID_CURR, 'label_invalid' FROM rows WHERE labelled AND (TARGET IS NULL OR TARGET NOT IN (0, 1))
