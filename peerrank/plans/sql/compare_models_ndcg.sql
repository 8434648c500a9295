WITH o AS (SELECT DISTINCT * FROM loan_offers),
b AS (SELECT model, request_id, variant_no, max(CASE WHEN NOT isnan(score) THEN score END) AS score FROM offer_scores GROUP BY model, request_id, variant_no),
ideal AS (SELECT CAST(i AS BIGINT) AS m, sum(1 / log2(i + 1)) OVER (ORDER BY i) AS idcg FROM range(1, 51) t(i)),
models AS (SELECT DISTINCT model FROM offer_scores),
bm AS (SELECT * FROM b),
pr AS (SELECT DISTINCT model, request_id FROM bm),
s AS (SELECT pr.model, x.offer_id, x.request_id, x.variant_no, x.is_deal, bm.score FROM o x JOIN pr USING (request_id)
  LEFT JOIN bm ON bm.model = pr.model AND bm.request_id = x.request_id AND bm.variant_no = x.variant_no),
p AS (SELECT *, row_number() OVER (PARTITION BY model, request_id ORDER BY score DESC NULLS LAST, variant_no, offer_id) AS pos FROM s),
r AS (SELECT model, request_id, count(*) AS n_offers, count(*) FILTER (WHERE is_deal = 1) AS n_deals, count(score) AS n_scored,
  coalesce(sum(CASE WHEN is_deal = 1 AND pos <= 5 THEN 1 / log2(pos + 1) END), 0) AS dcg FROM p GROUP BY model, request_id),
n AS (SELECT r.*, dcg / ideal.idcg AS ndcg_at_5 FROM r LEFT JOIN ideal ON ideal.m = least(r.n_deals, 5) WHERE n_scored > 0)
SELECT models.model, avg(ndcg_at_5) AS mean_ndcg_at_5, count(ndcg_at_5) AS n_requests FROM models LEFT JOIN n USING (model) GROUP BY models.model
