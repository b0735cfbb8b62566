WITH profiles AS (
    (WITH sessions AS (FROM $parsed_sessions WHERE msk_business_dt_str BETWEEN '2025-03-03' AND '2025-03-30')
     SELECT true AS is_old, * FROM $user_mart WHERE puid IS NOT NULL)
    UNION ALL
    (WITH sessions AS (FROM $parsed_sessions WHERE msk_business_dt_str BETWEEN '2025-03-31' AND '2025-04-27')
     SELECT false, * FROM $user_mart WHERE puid IS NOT NULL)
), numbers AS (
    UNPIVOT (
        SELECT is_old, round(CAST(COLUMNS('total_hours|active_days|_count$|_rate$') AS DOUBLE), 6) FROM profiles
    ) ON COLUMNS(* EXCLUDE (is_old)) INTO NAME feature VALUE x
), texts AS (
    UNPIVOT (SELECT is_old, favorite_genre, favorite_content_type, favourite_platform FROM profiles)
    ON COLUMNS(* EXCLUDE (is_old)) INTO NAME feature VALUE x
), counts AS (
    SELECT feature, false AS is_text,
           sum(count(*) FILTER (is_old)) OVER up_to AS in_old, sum(count(*) FILTER (NOT is_old)) OVER up_to AS in_new
    FROM numbers GROUP BY feature, x WINDOW up_to AS (PARTITION BY feature ORDER BY x)
    UNION ALL
    SELECT feature, true, count(*) FILTER (is_old), count(*) FILTER (NOT is_old) FROM texts GROUP BY feature, x
), users AS (
    SELECT feature, count(*) FILTER (is_old) AS old_users, count(*) FILTER (NOT is_old) AS new_users
    FROM unnest([
        'total_hours', 'active_days', 'unique_content_count', 'unique_genres_count', 'completion_rate',
        'adult_content_count', 'kids_content_count', 'favorite_genre', 'favorite_content_type', 'favourite_platform'
    ]) AS features(feature)
    LEFT JOIN (SELECT feature, is_old FROM numbers UNION ALL SELECT feature, is_old FROM texts) USING (feature)
    GROUP BY feature
)
SELECT feature, old_users, new_users, CASE WHEN bool_or(is_text) THEN sum(gap) / 2 ELSE max(gap) END AS distance
FROM (
    SELECT *, abs(in_old / nullif(old_users, 0) - in_new / nullif(new_users, 0)) AS gap
    FROM users LEFT JOIN counts USING (feature)
)
GROUP BY feature, old_users, new_users
