WITH n AS (
  SELECT 'channel' AS column_name, channel AS value FROM new_offers
  UNION ALL SELECT 'offer_type' AS column_name, offer_type AS value FROM new_offers
  UNION ALL SELECT 'verif_compl' AS column_name, verif_compl AS value FROM new_offers
  UNION ALL SELECT 'risk_level_map' AS column_name, risk_level_map AS value FROM new_offers
  UNION ALL SELECT 'verif_need' AS column_name, verif_need AS value FROM new_offers
  UNION ALL SELECT 'need_2ndfl' AS column_name, need_2ndfl AS value FROM new_offers),
seen AS (
  SELECT 'channel' AS column_name, channel AS value FROM loan_offers
  UNION ALL SELECT 'offer_type' AS column_name, offer_type AS value FROM loan_offers
  UNION ALL SELECT 'verif_compl' AS column_name, verif_compl AS value FROM loan_offers
  UNION ALL SELECT 'risk_level_map' AS column_name, risk_level_map AS value FROM loan_offers
  UNION ALL SELECT 'verif_need' AS column_name, verif_need AS value FROM loan_offers
  UNION ALL SELECT 'need_2ndfl' AS column_name, need_2ndfl AS value FROM loan_offers)
SELECT column_name, value, count(*) AS n_rows FROM n
WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM seen s WHERE s.column_name = n.column_name AND s.value = n.value)
GROUP BY column_name, value
