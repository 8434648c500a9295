SELECT 'offer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "offer_id" IS NULL) AS null_count, count(DISTINCT "offer_id") AS distinct_count FROM loan_offers
UNION ALL SELECT 'app_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "app_id" IS NULL) AS null_count, count(DISTINCT "app_id") AS distinct_count FROM loan_offers
UNION ALL SELECT 'request_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE "request_id" IS NULL) AS null_count, count(DISTINCT "request_id") AS distinct_count FROM loan_offers
UNION ALL SELECT 'variant_no' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "variant_no" IS NULL) AS null_count, count(DISTINCT "variant_no") AS distinct_count FROM loan_offers
UNION ALL SELECT 'request_received' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE "request_received" IS NULL) AS null_count, count(DISTINCT "request_received") AS distinct_count FROM loan_offers
UNION ALL SELECT 'date_part' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "date_part" IS NULL) AS null_count, count(DISTINCT "date_part") AS distinct_count FROM loan_offers
UNION ALL SELECT 'limit' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "limit" IS NULL OR isnan("limit")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("limit") THEN "limit" END) AS distinct_count FROM loan_offers
UNION ALL SELECT 'req_loan_amount' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "req_loan_amount" IS NULL OR isnan("req_loan_amount")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("req_loan_amount") THEN "req_loan_amount" END) AS distinct_count FROM loan_offers
UNION ALL SELECT 'term' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "term" IS NULL) AS null_count, count(DISTINCT "term") AS distinct_count FROM loan_offers
UNION ALL SELECT 'req_term' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "req_term" IS NULL) AS null_count, count(DISTINCT "req_term") AS distinct_count FROM loan_offers
UNION ALL SELECT 'rate' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "rate" IS NULL) AS null_count, count(DISTINCT "rate") AS distinct_count FROM loan_offers
UNION ALL SELECT 'eva' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "eva" IS NULL) AS null_count, count(DISTINCT "eva") AS distinct_count FROM loan_offers
UNION ALL SELECT 'eva_perc' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "eva_perc" IS NULL) AS null_count, count(DISTINCT "eva_perc") AS distinct_count FROM loan_offers
UNION ALL SELECT 'ncl' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "ncl" IS NULL) AS null_count, count(DISTINCT "ncl") AS distinct_count FROM loan_offers
UNION ALL SELECT 'pil1mtrx_offer' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE "pil1mtrx_offer" IS NULL OR isnan("pil1mtrx_offer")) AS null_count, count(DISTINCT CASE WHEN NOT isnan("pil1mtrx_offer") THEN "pil1mtrx_offer" END) AS distinct_count FROM loan_offers
UNION ALL SELECT 'channel' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "channel" IS NULL) AS null_count, count(DISTINCT "channel") AS distinct_count FROM loan_offers
UNION ALL SELECT 'offer_type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "offer_type" IS NULL) AS null_count, count(DISTINCT "offer_type") AS distinct_count FROM loan_offers
UNION ALL SELECT 'verif_compl' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "verif_compl" IS NULL) AS null_count, count(DISTINCT "verif_compl") AS distinct_count FROM loan_offers
UNION ALL SELECT 'risk_level_map' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "risk_level_map" IS NULL) AS null_count, count(DISTINCT "risk_level_map") AS distinct_count FROM loan_offers
UNION ALL SELECT 'verif_need' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "verif_need" IS NULL) AS null_count, count(DISTINCT "verif_need") AS distinct_count FROM loan_offers
UNION ALL SELECT 'need_2ndfl' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE "need_2ndfl" IS NULL) AS null_count, count(DISTINCT "need_2ndfl") AS distinct_count FROM loan_offers
UNION ALL SELECT 'is_deal' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE "is_deal" IS NULL) AS null_count, count(DISTINCT "is_deal") AS distinct_count FROM loan_offers
