WITH a AS (SELECT request_id, variant_no, max(CASE WHEN NOT isnan(score) THEN score END) AS score FROM offer_scores WHERE model = 'model_a' GROUP BY request_id, variant_no),
b AS (SELECT request_id, variant_no, max(CASE WHEN NOT isnan(score) THEN score END) AS score FROM offer_scores WHERE model = 'model_b' GROUP BY request_id, variant_no),
k AS (SELECT request_id, variant_no FROM a UNION SELECT request_id, variant_no FROM b)
SELECT k.request_id, k.variant_no, 0.5 * a.score + 0.5 * b.score AS score FROM k LEFT JOIN a USING (request_id, variant_no) LEFT JOIN b USING (request_id, variant_no)
