SELECT count(*) FILTER (WHERE "limit" / 1e6 > 100) AS n_limit_over_100m,
  count(*) FILTER (WHERE req_loan_amount / 1e6 > 200) AS n_req_over_200m FROM loan_offers
