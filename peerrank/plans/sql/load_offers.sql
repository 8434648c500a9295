SELECT 'loan_offers' AS table_name, count(*) AS n_rows, 22 AS n_columns FROM loan_offers
UNION ALL SELECT 'new_offers', count(*), 21 FROM new_offers
UNION ALL SELECT 'app_features', count(*), 24 FROM app_features
