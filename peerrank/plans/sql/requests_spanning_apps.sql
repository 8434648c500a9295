SELECT request_id, count(DISTINCT app_id) + max(CASE WHEN app_id IS NULL THEN 1 ELSE 0 END) AS n_apps
FROM loan_offers GROUP BY request_id HAVING count(DISTINCT app_id) + max(CASE WHEN app_id IS NULL THEN 1 ELSE 0 END) > 1
