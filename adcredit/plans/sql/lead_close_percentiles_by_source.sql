-- Median and 90th percentile days to a successful lead per source, by explicit position.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
won AS (
    SELECT utm_source, CAST(CAST(created_at AS DATE) - CAST(visit_date AS DATE) AS BIGINT) AS lag,
           row_number() OVER (PARTITION BY utm_source ORDER BY CAST(created_at AS DATE) - CAST(visit_date AS DATE)) AS pos,
           count(*) OVER (PARTITION BY utm_source) AS n
    FROM attributed WHERE status_id = 142 AND lead_id IS NOT NULL
)
SELECT utm_source, max(n) AS purchases,
       max(lag) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(lag) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
       max(lag) AS max_lag
FROM won GROUP BY utm_source
