, aged AS (SELECT gender, CAST(age AS DOUBLE) AS x FROM silver WHERE age IS NOT NULL),
bounds AS (SELECT min(x) AS lo, max(x) AS hi FROM aged),
binned AS (
    SELECT gender, lo, hi,
           CAST(CASE WHEN hi > lo THEN least(floor((x - lo) * 30 / (hi - lo)) + 1, 30) ELSE 1 END AS INTEGER) AS bin
    FROM (SELECT gender, x, (SELECT lo FROM bounds) AS lo, (SELECT hi FROM bounds) AS hi FROM aged)
)
SELECT gender, bin, lo + (bin - 1) * ((hi - lo) / 30) AS bin_start, lo + bin * ((hi - lo) / 30) AS bin_end,
       count(*) AS count
FROM binned GROUP BY gender, bin, lo, hi
