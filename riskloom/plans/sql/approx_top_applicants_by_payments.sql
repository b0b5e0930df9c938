-- The ten applicants with the most payment rows (exact counts), ranked by count then key.
WITH c AS (SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS approx_rows
           FROM installments_payments GROUP BY SK_ID_CURR),
r AS (SELECT SK_ID_CURR, approx_rows,
             CAST(row_number() OVER (ORDER BY approx_rows DESC, SK_ID_CURR ASC NULLS FIRST) AS INTEGER) AS rank
      FROM c)
SELECT SK_ID_CURR, approx_rows, rank FROM r WHERE rank <= 10
