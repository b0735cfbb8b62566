SELECT * FROM $parsed_sessions WHERE msk_business_dt_str BETWEEN DATE '2025-02-01' AND DATE '2025-03-31'
