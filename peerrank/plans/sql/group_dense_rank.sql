WITH num AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate,
    CASE WHEN regexp_matches(regexp_replace(eva, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(eva, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(eva, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS eva,
    CASE WHEN regexp_matches(regexp_replace(eva_perc, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(eva_perc, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(eva_perc, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS eva_perc,
    CASE WHEN regexp_matches(regexp_replace(ncl, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(ncl, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(ncl, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ncl,
    CASE WHEN NOT isnan("limit") AND "limit" / 1e6 > -1 THEN ln(1 + "limit" / 1e6) END AS "limit",
    CASE WHEN NOT isnan(req_loan_amount) AND req_loan_amount / 1e6 > -1 THEN ln(1 + req_loan_amount / 1e6) END AS req_loan_amount)
  FROM loan_offers),
feat AS (
  SELECT offer_id, app_id,
    CAST(CASE WHEN rate IS NOT NULL THEN dense_rank() OVER (PARTITION BY app_id ORDER BY rate ASC NULLS LAST) END AS INTEGER) AS rate_rank_in_app,
    CAST(CASE WHEN "limit" IS NOT NULL THEN dense_rank() OVER (PARTITION BY app_id ORDER BY "limit" DESC NULLS LAST) END AS INTEGER) AS limit_rank_in_app,
    CAST(CASE WHEN term IS NOT NULL THEN dense_rank() OVER (PARTITION BY app_id ORDER BY term DESC NULLS LAST) END AS INTEGER) AS term_rank_in_app,
    CAST(CASE WHEN eva IS NOT NULL THEN dense_rank() OVER (PARTITION BY app_id ORDER BY eva DESC NULLS LAST) END AS INTEGER) AS eva_rank_in_app,
    CAST(CASE WHEN ncl IS NOT NULL THEN dense_rank() OVER (PARTITION BY app_id ORDER BY ncl ASC NULLS LAST) END AS INTEGER) AS ncl_rank_in_app,
    CAST(CASE WHEN variant_no IS NOT NULL THEN dense_rank() OVER (PARTITION BY app_id ORDER BY variant_no ASC NULLS LAST) END AS INTEGER) AS variant_rank_in_app
  FROM num)
SELECT DISTINCT * FROM feat
