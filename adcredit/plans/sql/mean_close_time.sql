-- The truncated mean of the non-zero campaign p90 values.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
funnel AS (
    SELECT CAST(visit_date AS DATE) AS visit_date,
           count(DISTINCT visitor_id) AS visitors_count,
           utm_source, utm_medium, utm_campaign,
           count(DISTINCT lead_id) AS leads_count,
           count(DISTINCT visitor_id) FILTER (WHERE status_id = 142) AS purchases_count,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM attributed
    GROUP BY CAST(visit_date AS DATE), utm_source, utm_medium, utm_campaign
),
spend AS (
    SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM ya_ads GROUP BY CAST(campaign_date AS DATE), utm_source, utm_medium, utm_campaign
    UNION
    SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM vk_ads GROUP BY CAST(campaign_date AS DATE), utm_source, utm_medium, utm_campaign
),
mart AS (
    SELECT f.visit_date, f.visitors_count, f.utm_source, f.utm_medium, f.utm_campaign, s.total_cost,
           f.leads_count, f.purchases_count, f.revenue
    FROM funnel AS f
    LEFT JOIN spend AS s ON f.visit_date = s.campaign_date AND f.utm_source = s.utm_source AND f.utm_medium = s.utm_medium AND f.utm_campaign = s.utm_campaign
),
totals AS (
    SELECT utm_source, utm_medium, utm_campaign,
           CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
           CAST(sum(leads_count) AS BIGINT) AS leads_count,
           CAST(sum(purchases_count) AS BIGINT) AS purchases_count,
           CAST(coalesce(sum(total_cost), 0) AS BIGINT) AS total_cost,
           CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
    FROM mart WHERE utm_source IN ('yandex', 'vk')
    GROUP BY utm_source, utm_medium, utm_campaign
    HAVING coalesce(sum(total_cost), 0) > 0
),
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
SELECT CAST(sum(p.close_leads_90perc) // nullif(count(*) FILTER (WHERE p.close_leads_90perc <> 0), 0) AS BIGINT) AS middle_90_perc,
       count(*) AS campaigns_count,
       count(*) FILTER (WHERE p.close_leads_90perc <> 0) AS nonzero_count
FROM totals AS t LEFT JOIN p90 AS p
  ON t.utm_source = p.utm_source AND t.utm_medium = p.utm_medium AND t.utm_campaign = p.utm_campaign
