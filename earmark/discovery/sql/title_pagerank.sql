WITH RECURSIVE edges AS $next_title_transitions,
nodes AS (
    SELECT node, node IN (SELECT from_content_id FROM edges) AS has_edges, count(*) OVER () AS n
    FROM (SELECT from_content_id AS node FROM edges UNION SELECT to_content_id FROM edges)
),
scores AS (
    SELECT 0 AS step, node, has_edges, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, node, has_edges, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(has_edges, 0, score)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT to_content_id, sum(score * "share") AS inflow
        FROM scores JOIN edges ON from_content_id = node
        GROUP BY to_content_id
    ) ON to_content_id = node
    WHERE step < 20
)
SELECT node AS main_content_id, score FROM scores WHERE step = 20
