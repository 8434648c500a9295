SELECT DISTINCT offer_id, CASE WHEN regexp_matches(regexp_replace(date_part, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(date_part, '^\s+|\s+$', '', 'g') AS DATE) END AS date_part FROM loan_offers
