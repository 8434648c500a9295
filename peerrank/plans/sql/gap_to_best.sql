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
    CAST(rate - min(rate) OVER (PARTITION BY app_id) AS DOUBLE) AS rate_diff_from_best,
    CAST(max("limit") OVER (PARTITION BY app_id) - "limit" AS DOUBLE) AS limit_diff_from_best,
    CAST(max(eva) OVER (PARTITION BY app_id) - eva AS DOUBLE) AS eva_diff_from_best,
    CAST(ncl - min(ncl) OVER (PARTITION BY app_id) AS DOUBLE) AS ncl_diff_from_best,
    CAST(rate - min(rate) OVER (PARTITION BY app_id) AS DOUBLE) AS delta_rate_to_best,
    CAST(max("limit") OVER (PARTITION BY app_id) - "limit" AS DOUBLE) AS delta_limit_to_best,
    CAST(max(eva) OVER (PARTITION BY app_id) - eva AS DOUBLE) AS delta_eva_to_best
  FROM num)
SELECT DISTINCT * FROM feat
