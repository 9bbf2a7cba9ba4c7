-- Unit economics per source and medium.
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
SELECT utm_source, utm_medium,
       CASE WHEN CAST(sum(visitors_count) AS HUGEINT) IS NULL OR CAST(sum(visitors_count) AS HUGEINT) = 0 OR (CAST(sum(total_cost) AS HUGEINT) * 1) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((CAST(sum(total_cost) AS HUGEINT) * 1) < 0) <> (CAST(sum(visitors_count) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs((CAST(sum(total_cost) AS HUGEINT) * 1)) * 200 + abs(CAST(sum(visitors_count) AS HUGEINT))) // (2 * abs(CAST(sum(visitors_count) AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS cpu,
       CASE WHEN CAST(sum(leads_count) AS HUGEINT) IS NULL OR CAST(sum(leads_count) AS HUGEINT) = 0 OR (CAST(sum(total_cost) AS HUGEINT) * 1) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((CAST(sum(total_cost) AS HUGEINT) * 1) < 0) <> (CAST(sum(leads_count) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs((CAST(sum(total_cost) AS HUGEINT) * 1)) * 200 + abs(CAST(sum(leads_count) AS HUGEINT))) // (2 * abs(CAST(sum(leads_count) AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS cpl,
       CASE WHEN CAST(sum(purchases_count) AS HUGEINT) IS NULL OR CAST(sum(purchases_count) AS HUGEINT) = 0 OR (CAST(sum(total_cost) AS HUGEINT) * 1) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((CAST(sum(total_cost) AS HUGEINT) * 1) < 0) <> (CAST(sum(purchases_count) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs((CAST(sum(total_cost) AS HUGEINT) * 1)) * 200 + abs(CAST(sum(purchases_count) AS HUGEINT))) // (2 * abs(CAST(sum(purchases_count) AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS cppu,
       CASE WHEN CAST(sum(total_cost) AS HUGEINT) IS NULL OR CAST(sum(total_cost) AS HUGEINT) = 0 OR (CAST(sum(revenue) - sum(total_cost) AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((CAST(sum(revenue) - sum(total_cost) AS HUGEINT) * 100) < 0) <> (CAST(sum(total_cost) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs((CAST(sum(revenue) - sum(total_cost) AS HUGEINT) * 100)) * 200 + abs(CAST(sum(total_cost) AS HUGEINT))) // (2 * abs(CAST(sum(total_cost) AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS roi
FROM mart
WHERE utm_source IN ('yandex', 'vk') 
GROUP BY utm_source, utm_medium
