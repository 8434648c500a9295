WITH o AS (SELECT DISTINCT * FROM loan_offers),
b AS (SELECT model, request_id, variant_no, max(CASE WHEN NOT isnan(score) THEN score END) AS score FROM offer_scores GROUP BY model, request_id, variant_no),
ideal AS (SELECT CAST(i AS BIGINT) AS m, sum(1 / log2(i + 1)) OVER (ORDER BY i) AS idcg FROM range(1, 51) t(i)),
bm AS (SELECT * FROM b),
pr AS (SELECT DISTINCT model, request_id FROM bm),
s AS (SELECT pr.model, x.offer_id, x.request_id, x.variant_no, x.is_deal, bm.score FROM o x JOIN pr USING (request_id)
  LEFT JOIN bm ON bm.model = pr.model AND bm.request_id = x.request_id AND bm.variant_no = x.variant_no),
p AS (SELECT *, row_number() OVER (PARTITION BY model, request_id ORDER BY score DESC NULLS LAST, variant_no, offer_id) AS pos FROM s),
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(1, 11) t(k)),
r AS (SELECT model, request_id, count(*) FILTER (WHERE is_deal = 1) AS n_deals, count(score) AS n_scored FROM p GROUP BY model, request_id),
d AS (SELECT r.model, r.request_id, ks.k, r.n_deals, coalesce((SELECT sum(1 / log2(p.pos + 1)) FROM p WHERE p.model = r.model AND p.request_id = r.request_id AND p.is_deal = 1 AND p.pos <= ks.k), 0) AS dcg
  FROM r, ks WHERE r.n_scored > 0)
SELECT m.model, ks.k, avg(dcg / ideal.idcg) AS mean_ndcg, count(ideal.idcg) AS n_requests
FROM (SELECT DISTINCT model FROM offer_scores) m CROSS JOIN ks LEFT JOIN d ON d.model = m.model AND d.k = ks.k LEFT JOIN ideal ON ideal.m = least(d.n_deals, d.k)
GROUP BY m.model, ks.k
