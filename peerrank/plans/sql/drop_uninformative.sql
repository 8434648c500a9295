WITH p AS (
SELECT 'app_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "app_id" IS NULL) AS null_count, count(DISTINCT "app_id") AS distinct_count FROM app_features
UNION ALL SELECT 'date_part' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "date_part" IS NULL) AS null_count, count(DISTINCT "date_part") AS distinct_count FROM app_features
UNION ALL SELECT 'client_age' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "client_age" IS NULL) AS null_count, count(DISTINCT "client_age") AS distinct_count FROM app_features
UNION ALL SELECT 'monthly_income_amt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "monthly_income_amt" IS NULL OR isnan("monthly_income_amt")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("monthly_income_amt") THEN "monthly_income_amt" END) AS distinct_count FROM app_features
UNION ALL SELECT 'credit_history_months' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "credit_history_months" IS NULL) AS null_count, count(DISTINCT "credit_history_months") AS distinct_count FROM app_features
UNION ALL SELECT 'open_loans_cnt' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "open_loans_cnt" IS NULL) AS null_count, count(DISTINCT "open_loans_cnt") AS distinct_count FROM app_features
UNION ALL SELECT 'dti_ratio' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "dti_ratio" IS NULL OR isnan("dti_ratio")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("dti_ratio") THEN "dti_ratio" END) AS distinct_count FROM app_features
UNION ALL SELECT 'employment_type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "employment_type" IS NULL) AS null_count, count(DISTINCT "employment_type") AS distinct_count FROM app_features
UNION ALL SELECT 'region_code' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "region_code" IS NULL) AS null_count, count(DISTINCT "region_code") AS distinct_count FROM app_features
UNION ALL SELECT 'segment' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "segment" IS NULL) AS null_count, count(DISTINCT "segment") AS distinct_count FROM app_features
UNION ALL SELECT 'profuct_upsell_flag' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "profuct_upsell_flag" IS NULL OR isnan("profuct_upsell_flag")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("profuct_upsell_flag") THEN "profuct_upsell_flag" END) AS distinct_count FROM app_features
UNION ALL SELECT 'per_capita_income_rur_amt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "per_capita_income_rur_amt" IS NULL OR isnan("per_capita_income_rur_amt")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("per_capita_income_rur_amt") THEN "per_capita_income_rur_amt" END) AS distinct_count FROM app_features
UNION ALL SELECT 'lanumberofchildren' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "lanumberofchildren" IS NULL OR isnan("lanumberofchildren")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("lanumberofchildren") THEN "lanumberofchildren" END) AS distinct_count FROM app_features
UNION ALL SELECT 'laorganizationtype' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "laorganizationtype" IS NULL) AS null_count, count(DISTINCT "laorganizationtype") AS distinct_count FROM app_features
UNION ALL SELECT 'loanapplrealtytype' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "loanapplrealtytype" IS NULL) AS null_count, count(DISTINCT "loanapplrealtytype") AS distinct_count FROM app_features
UNION ALL SELECT 'loanapplworktype' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "loanapplworktype" IS NULL) AS null_count, count(DISTINCT "loanapplworktype") AS distinct_count FROM app_features
UNION ALL SELECT 'lalifeinsurance' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "lalifeinsurance" IS NULL) AS null_count, count(DISTINCT "lalifeinsurance") AS distinct_count FROM app_features
UNION ALL SELECT 'loanapplsocialstatus' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "loanapplsocialstatus" IS NULL) AS null_count, count(DISTINCT "loanapplsocialstatus") AS distinct_count FROM app_features
UNION ALL SELECT 'anotherincome_rur_amt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "anotherincome_rur_amt" IS NULL OR isnan("anotherincome_rur_amt")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("anotherincome_rur_amt") THEN "anotherincome_rur_amt" END) AS distinct_count FROM app_features
UNION ALL SELECT 'loanapplpositiontype' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "loanapplpositiontype" IS NULL) AS null_count, count(DISTINCT "loanapplpositiontype") AS distinct_count FROM app_features
UNION ALL SELECT 'country' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "country" IS NULL) AS null_count, count(DISTINCT "country") AS distinct_count FROM app_features
UNION ALL SELECT 'gp_date' AS column_name, 'date' AS data_type, count(*) FILTER (WHERE "gp_date" IS NULL) AS null_count, count(DISTINCT "gp_date") AS distinct_count FROM app_features
UNION ALL SELECT 'ei_date' AS column_name, 'date' AS data_type, count(*) FILTER (WHERE "ei_date" IS NULL) AS null_count, count(DISTINCT "ei_date") AS distinct_count FROM app_features
UNION ALL SELECT 'nb_date' AS column_name, 'date' AS data_type, count(*) FILTER (WHERE "nb_date" IS NULL) AS null_count, count(DISTINCT "nb_date") AS distinct_count FROM app_features)
SELECT column_name, distinct_count,
  column_name NOT IN ('app_id', 'date_part') AND (distinct_count = 0 OR column_name IN ('gp_date', 'ei_date', 'nb_date')) AS dropped,
  CASE WHEN column_name IN ('app_id', 'date_part') THEN NULL WHEN distinct_count = 0 THEN 'empty' WHEN column_name IN ('gp_date', 'ei_date', 'nb_date') THEN 'listed' END AS reason
FROM p
