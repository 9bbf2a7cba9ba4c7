-- Payback per source and medium.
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
    SELECT utm_source, utm_medium, CAST(coalesce(sum(total_cost), 0) AS BIGINT) AS total_cost,
           CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
    FROM mart GROUP BY utm_source, utm_medium HAVING coalesce(sum(total_cost), 0) > 0
)
SELECT utm_source, utm_medium, total_cost, revenue, revenue - total_cost AS net_profit,
       CASE WHEN CAST(total_cost AS HUGEINT) IS NULL OR CAST(total_cost AS HUGEINT) = 0 OR (CAST(revenue - total_cost AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((CAST(revenue - total_cost AS HUGEINT) * 100) < 0) <> (CAST(total_cost AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs((CAST(revenue - total_cost AS HUGEINT) * 100)) * 200 + abs(CAST(total_cost AS HUGEINT))) // (2 * abs(CAST(total_cost AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS roi,
       revenue >= total_cost AS pays_back
FROM totals
