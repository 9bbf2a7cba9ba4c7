-- Scorecard rows with negative profit.
SELECT * FROM (WITH paid AS (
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
SELECT t.utm_source, t.utm_medium, t.utm_campaign, t.visitors_count, t.leads_count,
       t.purchases_count, t.total_cost, t.revenue,
       row_number() OVER (ORDER BY t.revenue - t.total_cost DESC, t.utm_source ASC NULLS LAST,
                          t.utm_medium ASC NULLS LAST, t.utm_campaign ASC NULLS LAST) AS place,
       CASE WHEN t.visitors_count = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE CASE WHEN CAST(t.visitors_count AS HUGEINT) IS NULL OR CAST(t.visitors_count AS HUGEINT) = 0 OR (CAST(t.total_cost AS HUGEINT) * 1) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((CAST(t.total_cost AS HUGEINT) * 1) < 0) <> (CAST(t.visitors_count AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs((CAST(t.total_cost AS HUGEINT) * 1)) * 200 + abs(CAST(t.visitors_count AS HUGEINT))) // (2 * abs(CAST(t.visitors_count AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END END AS cpu,
       CASE WHEN t.leads_count = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE CASE WHEN CAST(t.leads_count AS HUGEINT) IS NULL OR CAST(t.leads_count AS HUGEINT) = 0 OR (CAST(t.total_cost AS HUGEINT) * 1) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((CAST(t.total_cost AS HUGEINT) * 1) < 0) <> (CAST(t.leads_count AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs((CAST(t.total_cost AS HUGEINT) * 1)) * 200 + abs(CAST(t.leads_count AS HUGEINT))) // (2 * abs(CAST(t.leads_count AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END END AS cpl,
       CASE WHEN t.purchases_count = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE CASE WHEN CAST(t.purchases_count AS HUGEINT) IS NULL OR CAST(t.purchases_count AS HUGEINT) = 0 OR (CAST(t.total_cost AS HUGEINT) * 1) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((CAST(t.total_cost AS HUGEINT) * 1) < 0) <> (CAST(t.purchases_count AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs((CAST(t.total_cost AS HUGEINT) * 1)) * 200 + abs(CAST(t.purchases_count AS HUGEINT))) // (2 * abs(CAST(t.purchases_count AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END END AS cppu,
       CASE WHEN t.total_cost = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE CASE WHEN CAST(t.total_cost AS HUGEINT) IS NULL OR CAST(t.total_cost AS HUGEINT) = 0 OR (CAST(t.revenue - t.total_cost AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((CAST(t.revenue - t.total_cost AS HUGEINT) * 100) < 0) <> (CAST(t.total_cost AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs((CAST(t.revenue - t.total_cost AS HUGEINT) * 100)) * 200 + abs(CAST(t.total_cost AS HUGEINT))) // (2 * abs(CAST(t.total_cost AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END END AS roi,
       t.revenue - t.total_cost AS net_profit,
       coalesce(p.close_leads_90perc, 0) AS close_leads_90perc,
       CAST(sum(p.close_leads_90perc) OVER () // nullif(count(CASE WHEN p.close_leads_90perc <> 0 THEN 1 END) OVER (), 0) AS BIGINT) AS middle_90_perc
FROM totals AS t
LEFT JOIN p90 AS p
    ON t.utm_source = p.utm_source AND t.utm_medium = p.utm_medium AND t.utm_campaign = p.utm_campaign) AS card WHERE net_profit < 0 ORDER BY place
