WITH o AS (SELECT DISTINCT * FROM loan_offers)
SELECT request_id, count(*) AS n_offers, count(*) FILTER (WHERE is_deal = 1) AS n_deals,
  count(*) FILTER (WHERE is_deal IS NULL OR is_deal NOT IN (0, 1)) AS n_bad_labels
FROM o GROUP BY request_id
HAVING count(*) FILTER (WHERE is_deal = 1) <> 1 OR count(*) FILTER (WHERE is_deal IS NULL OR is_deal NOT IN (0, 1)) > 0
