SELECT o.offer_id,
  (SELECT position FROM category_levels l WHERE l.kind = 'ordinal' AND l.column_name = 'verif_compl' AND l.level = o.verif_compl) AS verif_compl_ord,
  (SELECT position FROM category_levels l WHERE l.kind = 'ordinal' AND l.column_name = 'risk_level_map' AND l.level = o.risk_level_map) AS risk_level_map_ord,
  (SELECT position FROM category_levels l WHERE l.kind = 'ordinal' AND l.column_name = 'verif_need' AND l.level = o.verif_need) AS verif_need_ord,
  (SELECT position FROM category_levels l WHERE l.kind = 'ordinal' AND l.column_name = 'need_2ndfl' AND l.level = o.need_2ndfl) AS need_2ndfl_ord
FROM (SELECT DISTINCT * FROM loan_offers) o
