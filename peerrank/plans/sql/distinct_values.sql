SELECT DISTINCT column_name, value FROM (
  SELECT 'channel' AS column_name, channel AS value FROM loan_offers
  UNION ALL SELECT 'offer_type' AS column_name, offer_type AS value FROM loan_offers
  UNION ALL SELECT 'verif_compl' AS column_name, verif_compl AS value FROM loan_offers
  UNION ALL SELECT 'risk_level_map' AS column_name, risk_level_map AS value FROM loan_offers
  UNION ALL SELECT 'verif_need' AS column_name, verif_need AS value FROM loan_offers
  UNION ALL SELECT 'need_2ndfl' AS column_name, need_2ndfl AS value FROM loan_offers)
