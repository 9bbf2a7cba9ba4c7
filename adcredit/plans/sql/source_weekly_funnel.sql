-- Weekly funnel and cost per source.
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
)
SELECT CAST(date_trunc('week', visit_date) AS DATE) AS week_start, utm_source,
       CAST(sum(visitors_count) AS BIGINT) AS visitors_count, CAST(sum(leads_count) AS BIGINT) AS leads_count,
       CAST(sum(purchases_count) AS BIGINT) AS purchases_count, CAST(sum(total_cost) AS BIGINT) AS total_cost,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM mart WHERE visit_date IS NOT NULL GROUP BY 1, 2
