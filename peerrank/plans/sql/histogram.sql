WITH v AS (
  SELECT 'limit' AS column_name, CASE WHEN NOT isnan("limit") AND "limit" / 1e6 > -1 THEN ln(1 + "limit" / 1e6) END AS x FROM loan_offers
  UNION ALL SELECT 'req_loan_amount', CASE WHEN NOT isnan(req_loan_amount) AND req_loan_amount / 1e6 > -1 THEN ln(1 + req_loan_amount / 1e6) END FROM loan_offers),
v2 AS (SELECT * FROM v WHERE x IS NOT NULL),
b AS (SELECT column_name, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM v2 GROUP BY column_name),
bins AS (SELECT b.*, CAST(i AS INTEGER) AS bin FROM b, range(1, 31) t(i) WHERE b.w > 0 OR i = 1),
c AS (SELECT v2.column_name, CASE WHEN b.w = 0 THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 30) END AS bin, count(*) AS n FROM v2 JOIN b USING (column_name) GROUP BY ALL)
SELECT bins.column_name, bins.bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper, coalesce(c.n, 0) AS n_rows
FROM bins LEFT JOIN c USING (column_name, bin)
