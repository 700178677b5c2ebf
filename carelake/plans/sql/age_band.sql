SELECT *, CAST(CAST(floor(age / 5) * 5 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(age / 5) * 5 + 4 AS BIGINT) AS VARCHAR) AS age_range
FROM silver
