WITH o AS (SELECT DISTINCT * FROM loan_offers),
ideal AS (SELECT CAST(i AS BIGINT) AS m, sum(1 / log2(i + 1)) OVER (ORDER BY i) AS idcg FROM range(1, 51) t(i)),
s AS (SELECT *, -(CASE WHEN regexp_matches(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS score FROM o),
p AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC NULLS LAST, variant_no, offer_id) AS pos FROM s),
r AS (SELECT request_id, count(*) FILTER (WHERE is_deal = 1) AS n_deals,
  coalesce(sum(CASE WHEN is_deal = 1 AND pos <= 5 THEN 1 / log2(pos + 1) END), 0) AS dcg FROM p GROUP BY request_id)
SELECT avg(dcg / ideal.idcg) AS mean_ndcg_at_5, count(ideal.idcg) AS n_requests FROM r LEFT JOIN ideal ON ideal.m = least(r.n_deals, 5)
