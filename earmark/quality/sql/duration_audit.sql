SELECT count(*) AS title_rows,
       count(*) FILTER (duration IS NULL) AS null_count,
       count(*) FILTER (isnan(duration)) AS nan_count,
       count(*) FILTER (duration = 0) AS zero_count,
       count(*) FILTER (duration < 0) AS negative_count,
       count(*) FILTER (duration > 0 AND NOT isnan(duration)) AS positive_count
FROM (SELECT main_content_duration_hours AS duration FROM titles)
