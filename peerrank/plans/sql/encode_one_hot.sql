SELECT offer_id,
  CAST(coalesce(channel = 'web', false) AS INTEGER) AS channel_web,
  CAST(coalesce(channel = 'mobile_app', false) AS INTEGER) AS channel_mobile_app,
  CAST(coalesce(channel = 'branch', false) AS INTEGER) AS channel_branch,
  CAST(coalesce(channel = 'partner', false) AS INTEGER) AS channel_partner,
  CAST(coalesce(channel = 'call_center', false) AS INTEGER) AS channel_call_center,
  CAST(coalesce(offer_type = 'standard', false) AS INTEGER) AS offer_type_standard,
  CAST(coalesce(offer_type = 'preapproved', false) AS INTEGER) AS offer_type_preapproved,
  CAST(coalesce(offer_type = 'refinance', false) AS INTEGER) AS offer_type_refinance,
  CAST(coalesce(offer_type = 'top_up', false) AS INTEGER) AS offer_type_top_up
FROM (SELECT DISTINCT * FROM loan_offers)
