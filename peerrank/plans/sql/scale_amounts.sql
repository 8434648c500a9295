SELECT DISTINCT offer_id, CASE WHEN NOT isnan("limit") THEN "limit" / 1e6 END AS limit_mln,
  CASE WHEN NOT isnan(req_loan_amount) THEN req_loan_amount / 1e6 END AS req_loan_amount_mln
FROM loan_offers
