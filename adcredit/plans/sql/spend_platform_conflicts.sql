-- Keys reported by both platforms with both totals.
WITH ya AS (SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
                   CAST(sum(daily_spent) AS BIGINT) AS cost FROM ya_ads GROUP BY ALL),
vk AS (SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
              CAST(sum(daily_spent) AS BIGINT) AS cost FROM vk_ads GROUP BY ALL)
SELECT ya.campaign_date, ya.utm_source, ya.utm_medium, ya.utm_campaign, ya.cost AS ya_cost, vk.cost AS vk_cost,
       ya.cost IS NOT DISTINCT FROM vk.cost AS same
FROM ya JOIN vk ON ya.campaign_date = vk.campaign_date AND ya.utm_source IS NOT DISTINCT FROM vk.utm_source
   AND ya.utm_medium IS NOT DISTINCT FROM vk.utm_medium AND ya.utm_campaign IS NOT DISTINCT FROM vk.utm_campaign
