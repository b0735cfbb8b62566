SELECT * FROM titles ANTI JOIN title_feed USING (main_content_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, is_removed)
FROM title_feed
WHERE main_content_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY main_content_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_removed
