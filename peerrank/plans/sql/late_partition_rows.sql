WITH o AS (SELECT DISTINCT * FROM loan_offers),
d AS (SELECT offer_id, request_id, CAST(request_received AS DATE) AS received_date, CASE WHEN regexp_matches(regexp_replace(date_part, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(date_part, '^\s+|\s+$', '', 'g') AS DATE) END AS load_date FROM o)
SELECT offer_id, request_id, received_date, load_date, CAST(date_diff('day', received_date, load_date) AS INTEGER) AS days_late
FROM d WHERE load_date > received_date
