-- Spend per day and UTM triple with both platforms added.
WITH spend AS (
    SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads) AS ads
    GROUP BY CAST(campaign_date AS DATE), utm_source, utm_medium, utm_campaign
)
SELECT * FROM spend
