WITH exported AS (
    SELECT main_content_id, struct_pack(
        main_content_type, main_content_name, main_content_duration_hours, published_topic_title_list, main_author_id
    ) AS entry
    FROM titles
    WHERE main_content_id IS NOT NULL
), changes AS (
    SELECT main_content_id, changed_at, is_removed, CASE WHEN NOT is_removed THEN struct_pack(
        main_content_type, main_content_name, main_content_duration_hours, published_topic_title_list, main_author_id
    ) END AS entry
    FROM title_feed
    WHERE main_content_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY main_content_id, changed_at)
), effective AS (
    SELECT changes.*
    FROM changes
    LEFT JOIN (FROM exported QUALIFY count(*) OVER (PARTITION BY main_content_id) = 1) AS sole USING (main_content_id)
    QUALIFY is_removed OR changes.entry IS DISTINCT FROM
        lag(changes.entry, 1, sole.entry) OVER (PARTITION BY main_content_id ORDER BY changed_at)
), versions AS (
    SELECT main_content_id, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY main_content_id ORDER BY changed_at) AS valid_to, entry
    FROM effective
    QUALIFY NOT is_removed
    UNION ALL
    SELECT main_content_id, NULL, valid_to, entry
    FROM exported
    LEFT JOIN (SELECT main_content_id, min(changed_at) AS valid_to FROM effective GROUP BY ALL) USING (main_content_id)
)
SELECT main_content_id, valid_from, valid_to, unnest(entry) FROM versions
