WITH RECURSIVE num AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate,
    CASE WHEN regexp_matches(regexp_replace(eva, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(eva, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(eva, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS eva,
    CASE WHEN regexp_matches(regexp_replace(eva_perc, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(eva_perc, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(eva_perc, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS eva_perc,
    CASE WHEN regexp_matches(regexp_replace(ncl, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(ncl, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(ncl, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ncl,
    CASE WHEN NOT isnan("limit") AND "limit" / 1e6 > -1 THEN ln(1 + "limit" / 1e6) END AS "limit",
    CASE WHEN NOT isnan(req_loan_amount) AND req_loan_amount / 1e6 > -1 THEN ln(1 + req_loan_amount / 1e6) END AS req_loan_amount)
  FROM loan_offers),
feat AS (
  SELECT DISTINCT offer_id, request_id, variant_no, is_deal,
    CAST(eva AS DOUBLE) AS f_eva,
    CAST("limit" AS DOUBLE) AS f_limit,
    CAST(ncl AS DOUBLE) AS f_ncl,
    CAST(rate AS DOUBLE) AS f_rate,
    CAST(CAST(term AS DOUBLE) AS DOUBLE) AS f_term,
    CAST(CAST(variant_no AS DOUBLE) AS DOUBLE) AS f_variant_no,
    CAST(CASE WHEN NOT isnan(pil1mtrx_offer) THEN pil1mtrx_offer END AS DOUBLE) AS f_pil1mtrx_offer,
    CAST(CASE WHEN (req_loan_amount + 1) <> 0 THEN ("limit") / (req_loan_amount + 1) END AS DOUBLE) AS f_limit_to_req,
    CAST(CAST(term - req_term AS DOUBLE) AS DOUBLE) AS f_term_diff,
    CAST(count(offer_id) OVER (PARTITION BY app_id) AS DOUBLE) AS f_offers_cnt_per_app,
    CAST(CASE WHEN rate IS NOT NULL THEN dense_rank() OVER (PARTITION BY app_id ORDER BY rate ASC NULLS LAST) END AS DOUBLE) AS f_rate_rank_in_app,
    CAST(rate - min(rate) OVER (PARTITION BY app_id) AS DOUBLE) AS f_rate_diff_from_best,
    CAST(CASE WHEN eva IS NOT NULL THEN (rank() OVER (PARTITION BY app_id ORDER BY eva DESC NULLS LAST) + count(eva) OVER (PARTITION BY app_id ORDER BY eva DESC NULLS LAST)) / 2.0 / count(eva) OVER (PARTITION BY app_id) END AS DOUBLE) AS f_eva_pct_in_app,
    CAST(CASE WHEN CASE WHEN variant_no IS NOT NULL THEN dense_rank() OVER (PARTITION BY app_id ORDER BY variant_no ASC NULLS LAST) END = 1 THEN 1 ELSE 0 END AS DOUBLE) AS f_is_first_variant
  FROM num),
t AS (SELECT * FROM ranker_trees WHERE model = 'ranker_v1'),
roots AS (SELECT DISTINCT tree_id FROM t),
walk AS (
  SELECT f.offer_id, r.tree_id, CAST(0 AS BIGINT) AS node_id FROM feat f, roots r
  UNION ALL
  SELECT w.offer_id, w.tree_id,
    CASE WHEN x.v IS NULL OR isnan(x.v) THEN (CASE WHEN n.missing_goes_left THEN n.left_child ELSE n.right_child END)
         WHEN x.v < n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN t n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN feat f ON f.offer_id = w.offer_id,
  LATERAL (SELECT CASE n.feature WHEN 'eva' THEN f.f_eva WHEN 'limit' THEN f.f_limit WHEN 'ncl' THEN f.f_ncl WHEN 'rate' THEN f.f_rate WHEN 'term' THEN f.f_term WHEN 'variant_no' THEN f.f_variant_no WHEN 'pil1mtrx_offer' THEN f.f_pil1mtrx_offer WHEN 'limit_to_req' THEN f.f_limit_to_req WHEN 'term_diff' THEN f.f_term_diff WHEN 'offers_cnt_per_app' THEN f.f_offers_cnt_per_app WHEN 'rate_rank_in_app' THEN f.f_rate_rank_in_app WHEN 'rate_diff_from_best' THEN f.f_rate_diff_from_best WHEN 'eva_pct_in_app' THEN f.f_eva_pct_in_app WHEN 'is_first_variant' THEN f.f_is_first_variant END AS v) x
  WHERE n.feature IS NOT NULL),
scored AS (SELECT f.offer_id, f.request_id, f.variant_no, f.is_deal, sum(t.leaf_value) AS score
FROM walk w JOIN t ON t.tree_id = w.tree_id AND t.node_id = w.node_id
JOIN feat f ON f.offer_id = w.offer_id
WHERE t.feature IS NULL
GROUP BY f.offer_id, f.request_id, f.variant_no, f.is_deal),
v AS (SELECT * FROM scored WHERE ('0x' || substr(md5('42:' || CAST(request_id AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296),
ideal AS (SELECT CAST(i AS BIGINT) AS m, sum(1 / log2(i + 1)) OVER (ORDER BY i) AS idcg FROM range(1, 51) t(i)),
p AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC NULLS LAST, variant_no, offer_id) AS pos FROM v),
r AS (SELECT request_id, count(*) FILTER (WHERE is_deal = 1) AS n_deals,
  coalesce(sum(CASE WHEN is_deal = 1 AND pos <= 5 THEN 1 / log2(pos + 1) END), 0) AS dcg FROM p GROUP BY request_id)
SELECT 'ranker_v1' AS model, avg(dcg / ideal.idcg) AS mean_ndcg_at_5, count(ideal.idcg) AS n_requests
FROM r LEFT JOIN ideal ON ideal.m = least(r.n_deals, 5)
