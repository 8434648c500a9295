WITH o AS (SELECT DISTINCT * FROM loan_offers),
v AS (SELECT * FROM o WHERE ('0x' || substr(md5('42:' || CAST(request_id AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296),
b AS (SELECT request_id, variant_no, max(CASE WHEN model = 'model_a' AND NOT isnan(score) THEN score END) AS a,
  max(CASE WHEN model = 'model_b' AND NOT isnan(score) THEN score END) AS b FROM offer_scores GROUP BY request_id, variant_no),
w AS (SELECT CAST(i AS INTEGER) AS w FROM range(0, 101, 10) t(i)),
ideal AS (SELECT CAST(i AS BIGINT) AS m, sum(1 / log2(i + 1)) OVER (ORDER BY i) AS idcg FROM range(1, 51) t(i)),
s AS (SELECT w.w, v.offer_id, v.request_id, v.variant_no, v.is_deal, round((w.w * b.a + (100 - w.w) * b.b) / 100, 9) AS score
  FROM v CROSS JOIN w LEFT JOIN b USING (request_id, variant_no)),
p AS (SELECT *, row_number() OVER (PARTITION BY w, request_id ORDER BY score DESC NULLS LAST, variant_no, offer_id) AS pos FROM s),
r AS (SELECT w, request_id, count(*) FILTER (WHERE is_deal = 1) AS n_deals, count(score) AS n_scored,
  coalesce(sum(CASE WHEN is_deal = 1 AND pos <= 5 THEN 1 / log2(pos + 1) END), 0) AS dcg FROM p GROUP BY w, request_id),
n AS (SELECT r.w, dcg / ideal.idcg AS ndcg FROM r LEFT JOIN ideal ON ideal.m = least(r.n_deals, 5) WHERE n_scored > 0),
m AS (SELECT w.w AS weight_a_pct, avg(ndcg) AS mean_ndcg_at_5, count(ndcg) AS n_requests FROM w LEFT JOIN n USING (w) GROUP BY w.w)
SELECT *, row_number() OVER (ORDER BY round(mean_ndcg_at_5, 9) DESC NULLS LAST, abs(weight_a_pct - 50), weight_a_pct) = 1 AS is_best FROM m
