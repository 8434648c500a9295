SELECT request_id, count(*) AS n_offers FROM loan_offers GROUP BY request_id
