WITH v AS (
  SELECT 'limit' AS column_name, CASE WHEN NOT isnan("limit") THEN "limit" / 1e6 END AS x FROM loan_offers
  UNION ALL SELECT 'req_loan_amount', CASE WHEN NOT isnan(req_loan_amount) THEN req_loan_amount / 1e6 END FROM loan_offers),
v2 AS (SELECT * FROM v WHERE x IS NOT NULL),
q AS (SELECT column_name, count(*) AS n_values, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v2 GROUP BY column_name)
SELECT q.column_name, n_values, q1, median, q3, q3 - q1 AS iqr,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v2 USING (column_name) GROUP BY q.column_name, n_values, q1, median, q3
