SELECT offer_id, count(*) AS n_rows, count(DISTINCT loan_offers) = 1 AS identical FROM loan_offers
GROUP BY offer_id HAVING count(*) > 1
