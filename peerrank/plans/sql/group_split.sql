SELECT DISTINCT request_id, ('0x' || substr(md5('42:' || CAST(request_id AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296 AS is_validation
FROM loan_offers
