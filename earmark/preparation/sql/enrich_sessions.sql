SELECT main_content_id, audition_id, puid, usage_platform_ru, session_date AS msk_business_dt_str, app_version,
       adult_content_flg, "hours", hours_sessions_long, kids_content_flg, usage_geo_id, __index_level_0__,
       main_content_type, main_content_name, main_content_duration_hours,
       array_to_string(genres, '|') AS published_topic_title_list, main_author_id
FROM $joined_rows
