WITH plays AS (SELECT puid, main_content_id, session_date FROM $joined_rows WHERE puid IS NOT NULL),
history AS (SELECT DISTINCT puid, main_content_id FROM plays WHERE session_date <= DATE '2025-04-13'),
targets AS (
    SELECT puid, main_content_id
    FROM plays
    WHERE session_date BETWEEN DATE '2025-04-14' AND DATE '2025-04-27' AND puid IN (SELECT puid FROM history)
    EXCEPT
    SELECT * FROM history
),
chart AS (
    SELECT main_content_id, row_number() OVER (ORDER BY count(*) DESC, main_content_id) AS place
    FROM history
    GROUP BY main_content_id
),
placed AS (
    SELECT puid, place - (
               SELECT count(*)
               FROM history JOIN chart AS own USING (main_content_id)
               WHERE history.puid = targets.puid AND own.place < chart.place
           ) AS list_place
    FROM targets LEFT JOIN chart USING (main_content_id)
),
by_user AS (
    SELECT k, puid, count(*) AS wanted, count(*) FILTER (list_place <= k) AS hits
    FROM (SELECT *, unnest([1, 5, 10]) AS k FROM placed)
    GROUP BY k, puid
)
SELECT k, count(puid) AS users, avg(sign(hits)) AS hit_rate, avg(hits / k) AS mean_precision,
       avg(hits / wanted) AS mean_recall
FROM (SELECT unnest([1, 5, 10]) AS k) LEFT JOIN by_user USING (k)
GROUP BY k
