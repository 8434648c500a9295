WITH o AS (SELECT DISTINCT * FROM loan_offers)
SELECT o.offer_id, o.request_id, o.variant_no, o.is_deal, a.score FROM o LEFT JOIN (SELECT request_id, variant_no, max(CASE WHEN NOT isnan(score) THEN score END) AS score FROM offer_scores WHERE model = 'model_a' GROUP BY request_id, variant_no) a USING (request_id, variant_no)
