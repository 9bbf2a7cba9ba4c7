-- Spend rows with no funnel row of equal day and tags.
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
)
SELECT * FROM spend AS s
WHERE NOT EXISTS (SELECT 1 FROM funnel AS f WHERE f.visit_date = s.campaign_date AND f.utm_source = s.utm_source
                  AND f.utm_medium = s.utm_medium AND f.utm_campaign = s.utm_campaign)
