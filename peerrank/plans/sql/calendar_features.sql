WITH d AS (SELECT DISTINCT offer_id, CASE WHEN regexp_matches(regexp_replace(date_part, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(date_part, '^\s+|\s+$', '', 'g') AS DATE) END AS dt FROM loan_offers)
SELECT offer_id, CAST(dayofmonth(dt) AS INTEGER) AS day, CAST(isodow(dt) - 1 AS INTEGER) AS weekday,
  CAST(weekofyear(dt) AS INTEGER) AS week, CAST(dayofmonth(dt) = 1 AS INTEGER) AS is_month_start,
  CAST(dt = last_day(dt) AS INTEGER) AS is_month_end
FROM d
