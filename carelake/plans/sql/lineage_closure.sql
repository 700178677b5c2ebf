, edges AS (SELECT DISTINCT source, target FROM lineage_events),
node_count AS (SELECT count(*) AS n FROM (SELECT source AS x FROM edges UNION SELECT target FROM edges)),
paths(dataset, upstream, depth) AS (
    SELECT target, source, 1 FROM edges
    UNION
    SELECT p.dataset, e.source, p.depth + 1
    FROM paths p JOIN edges e ON e.target = p.upstream
    WHERE p.depth < (SELECT n FROM node_count)
)
SELECT dataset, upstream, CAST(min(depth) AS INTEGER) AS depth FROM paths GROUP BY dataset, upstream
