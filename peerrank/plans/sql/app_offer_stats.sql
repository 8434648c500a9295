WITH num AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate,
    CASE WHEN regexp_matches(regexp_replace(eva, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(eva, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(eva, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS eva,
    CASE WHEN regexp_matches(regexp_replace(eva_perc, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(eva_perc, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(eva_perc, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS eva_perc,
    CASE WHEN regexp_matches(regexp_replace(ncl, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(ncl, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(ncl, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ncl,
    CASE WHEN NOT isnan("limit") AND "limit" / 1e6 > -1 THEN ln(1 + "limit" / 1e6) END AS "limit",
    CASE WHEN NOT isnan(req_loan_amount) AND req_loan_amount / 1e6 > -1 THEN ln(1 + req_loan_amount / 1e6) END AS req_loan_amount)
  FROM loan_offers)
SELECT app_id, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
  CAST(sum(is_deal) AS BIGINT) AS n_deals, min(rate) AS min_rate, avg(rate) AS mean_rate,
  stddev_samp(rate) AS std_rate, max("limit") AS max_limit, max(eva) AS max_eva, min(ncl) AS min_ncl
FROM num WHERE app_id IS NOT NULL GROUP BY app_id
