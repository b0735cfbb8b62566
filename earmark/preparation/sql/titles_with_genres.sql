SELECT *,
       [regexp_replace(trim(piece, ' '), '^''|''$', '', 'g')
        FOR piece IN string_split(published_topic_title_list, ', ')] AS genres
FROM $impute_duration
