-- Discrete 90th percentile of days to a successful lead per campaign, by explicit position ceil(0.9 n).
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
lags AS (
    SELECT * EXCLUDE (utm_content), CAST(CAST(created_at AS DATE) - CAST(visit_date AS DATE) AS INTEGER) AS diff_lids_day
    FROM attributed WHERE utm_source IN ('yandex', 'vk')
),
won AS (
    SELECT utm_source, utm_medium, utm_campaign, diff_lids_day,
           row_number() OVER (PARTITION BY utm_source, utm_medium, utm_campaign ORDER BY diff_lids_day) AS pos,
           count(*) OVER (PARTITION BY utm_source, utm_medium, utm_campaign) AS n
    FROM lags WHERE status_id = 142
),
p90 AS (
    SELECT utm_source, utm_medium, utm_campaign, CAST(diff_lids_day AS BIGINT) AS close_leads_90perc
    FROM won WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)
)
SELECT * FROM p90
