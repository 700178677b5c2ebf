, steps AS (
    SELECT DISTINCT rtrim(source, '/') AS source, rtrim(target, '/') AS target, TRY_CAST(timestamp AS TIMESTAMP) AS arrived
    FROM lineage_events WHERE TRY_CAST(timestamp AS TIMESTAMP) IS NOT NULL
),
arrivals(dataset, origin, arrived) AS (
    SELECT target, source, arrived FROM steps WHERE source NOT IN (SELECT target FROM steps)
    UNION
    SELECT s.target, a.origin, s.arrived FROM arrivals a JOIN steps s ON s.source = a.dataset AND s.arrived >= a.arrived
)
SELECT dataset, origin, min(arrived) AS first_at FROM arrivals GROUP BY dataset, origin
