SELECT * FROM app_features WHERE profuct_upsell_flag IS NOT NULL AND NOT isnan(profuct_upsell_flag)
