SELECT rows_before, rows_after, orphan_rows, rows_after - (rows_before - orphan_rows) AS added_rows,
       sign(rows_before - rows_after)
           * ((20000 * abs(rows_before - rows_after) + rows_before) // (2 * nullif(rows_before, 0))) / 100
           AS net_lost_percent
FROM (
    SELECT (SELECT count(*) FROM $valid_sessions) AS rows_before,
           (SELECT count(*) FROM $joined_rows) AS rows_after,
           (SELECT count(*) FROM $orphan_sessions) AS orphan_rows
)
