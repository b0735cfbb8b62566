-- Every session with the date that its text names: a year, an optional month, an optional day, then maybe a time.
SELECT * EXCLUDE (parts),
       try_cast(
           concat_ws('-', parts.y, coalesce(nullif(parts.m, ''), '1'), coalesce(nullif(parts.d, ''), '1')) AS DATE
       ) AS session_date
FROM (
    SELECT *,
           regexp_extract(
               CAST(msk_business_dt_str AS VARCHAR),
               '(?s)^[\s\v]*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?[\s\v]*$',
               ['y', 'm', 'd']
           ) AS parts
    FROM sessions
)
