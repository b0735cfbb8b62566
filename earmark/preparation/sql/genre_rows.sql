SELECT * FROM (SELECT * EXCLUDE (genres), unnest(genres) AS genre FROM $joined_rows) WHERE genre <> ''
