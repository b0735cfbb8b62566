(WITH sessions AS (SELECT * FROM $parsed_sessions WHERE msk_business_dt_str <= DATE '2025-01-31')
 SELECT DATE '2025-01-31' AS as_of_date, * FROM $user_mart)
UNION ALL
(WITH sessions AS (SELECT * FROM $parsed_sessions WHERE msk_business_dt_str <= DATE '2025-02-28')
 SELECT DATE '2025-02-28', * FROM $user_mart)
UNION ALL
(WITH sessions AS (SELECT * FROM $parsed_sessions WHERE msk_business_dt_str <= DATE '2025-03-31')
 SELECT DATE '2025-03-31', * FROM $user_mart)
