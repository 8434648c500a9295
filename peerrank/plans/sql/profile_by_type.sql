SELECT 'monthly_income_amt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "monthly_income_amt" IS NULL OR isnan("monthly_income_amt")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("monthly_income_amt") THEN "monthly_income_amt" END) AS distinct_count FROM app_features
UNION ALL SELECT 'dti_ratio' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "dti_ratio" IS NULL OR isnan("dti_ratio")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("dti_ratio") THEN "dti_ratio" END) AS distinct_count FROM app_features
UNION ALL SELECT 'profuct_upsell_flag' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "profuct_upsell_flag" IS NULL OR isnan("profuct_upsell_flag")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("profuct_upsell_flag") THEN "profuct_upsell_flag" END) AS distinct_count FROM app_features
UNION ALL SELECT 'per_capita_income_rur_amt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "per_capita_income_rur_amt" IS NULL OR isnan("per_capita_income_rur_amt")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("per_capita_income_rur_amt") THEN "per_capita_income_rur_amt" END) AS distinct_count FROM app_features
UNION ALL SELECT 'lanumberofchildren' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "lanumberofchildren" IS NULL OR isnan("lanumberofchildren")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("lanumberofchildren") THEN "lanumberofchildren" END) AS distinct_count FROM app_features
UNION ALL SELECT 'anotherincome_rur_amt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "anotherincome_rur_amt" IS NULL OR isnan("anotherincome_rur_amt")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("anotherincome_rur_amt") THEN "anotherincome_rur_amt" END) AS distinct_count FROM app_features
