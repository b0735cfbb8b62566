SELECT count(*) AS audience_size FROM (SELECT DISTINCT puid FROM $joined_rows)
