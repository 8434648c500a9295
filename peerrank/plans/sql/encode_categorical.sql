WITH vals AS (
  SELECT DISTINCT column_name, value FROM (
  SELECT 'channel' AS column_name, channel AS value FROM loan_offers
  UNION ALL SELECT 'offer_type' AS column_name, offer_type AS value FROM loan_offers
  UNION ALL SELECT 'verif_compl' AS column_name, verif_compl AS value FROM loan_offers
  UNION ALL SELECT 'risk_level_map' AS column_name, risk_level_map AS value FROM loan_offers
  UNION ALL SELECT 'verif_need' AS column_name, verif_need AS value FROM loan_offers
  UNION ALL SELECT 'need_2ndfl' AS column_name, need_2ndfl AS value FROM loan_offers) WHERE value IS NOT NULL),
dict AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code FROM vals)
SELECT o.offer_id,
  (SELECT code FROM dict WHERE column_name = 'channel' AND value = o.channel) AS channel,
  (SELECT code FROM dict WHERE column_name = 'offer_type' AND value = o.offer_type) AS offer_type,
  (SELECT code FROM dict WHERE column_name = 'verif_compl' AND value = o.verif_compl) AS verif_compl,
  (SELECT code FROM dict WHERE column_name = 'risk_level_map' AND value = o.risk_level_map) AS risk_level_map,
  (SELECT code FROM dict WHERE column_name = 'verif_need' AND value = o.verif_need) AS verif_need,
  (SELECT code FROM dict WHERE column_name = 'need_2ndfl' AND value = o.need_2ndfl) AS need_2ndfl
FROM (SELECT DISTINCT * FROM loan_offers) o
