SELECT o."offer_id", o."app_id", o."request_id", o."variant_no", o."request_received", o."date_part", o."limit", o."req_loan_amount", o."term", o."req_term", o."rate", o."eva", o."eva_perc", o."ncl", o."pil1mtrx_offer", o."channel", o."offer_type", o."verif_compl", o."risk_level_map", o."verif_need", o."need_2ndfl", o."is_deal",
  f."client_age", f."monthly_income_amt", f."credit_history_months", f."open_loans_cnt", f."dti_ratio", f."employment_type", f."region_code", f."segment", f."profuct_upsell_flag", f."per_capita_income_rur_amt", f."lanumberofchildren", f."laorganizationtype", f."loanapplrealtytype", f."loanapplworktype", f."lalifeinsurance", f."loanapplsocialstatus", f."anotherincome_rur_amt", f."loanapplpositiontype", f."country", f."gp_date", f."ei_date", f."nb_date"
FROM loan_offers o JOIN app_features f ON o.app_id = f.app_id AND o.date_part = f.date_part
