-- Pearson correlation of daily spend per source with daily organic visits over the whole day grid, from exact integer sums.
WITH organic AS (
    SELECT CAST(visit_date AS DATE) AS day, count(*) AS y FROM sessions
    WHERE medium = 'organic' AND visit_date IS NOT NULL GROUP BY 1
),
ads AS (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads),
days AS (SELECT day FROM organic UNION SELECT CAST(campaign_date AS DATE) FROM ads),
sources AS (SELECT DISTINCT utm_source FROM ads WHERE utm_source IS NOT NULL),
sp AS (SELECT CAST(campaign_date AS DATE) AS day, utm_source, sum(daily_spent) AS x FROM ads
       WHERE utm_source IS NOT NULL GROUP BY 1, 2),
g AS (
    SELECT s.utm_source, d.day, CAST(coalesce(sp.x, 0) AS HUGEINT) AS x, CAST(coalesce(o.y, 0) AS HUGEINT) AS y
    FROM sources AS s CROSS JOIN days AS d
    LEFT JOIN sp ON sp.utm_source = s.utm_source AND sp.day = d.day
    LEFT JOIN organic AS o ON o.day = d.day
),
sums AS (
SELECT utm_source, count(*) AS n,
       sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy
FROM g GROUP BY utm_source
),
m AS (
    SELECT *, CAST(n AS HUGEINT) * sxy - sx * sy AS cov,
              CAST(n AS HUGEINT) * sxx - sx * sx AS var_x,
              CAST(n AS HUGEINT) * syy - sy * sy AS var_y
    FROM sums
)
SELECT utm_source, n AS days_count,
       CASE WHEN var_x > 0 AND var_y > 0
            THEN CAST(cov AS DOUBLE) / sqrt(CAST(var_x AS DOUBLE) * CAST(var_y AS DOUBLE)) END AS correlation
FROM m
