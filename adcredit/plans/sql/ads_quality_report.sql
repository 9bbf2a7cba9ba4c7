-- Repeats, NULL tags and suspicious spend per ad table.
SELECT 'ya_ads' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ya_ads) AS d) AS repeated_rows,
       count(*) FILTER (WHERE utm_source IS NULL OR utm_medium IS NULL OR utm_campaign IS NULL) AS null_tag_rows,
       count(*) FILTER (WHERE daily_spent = 0) AS zero_spend_rows,
       count(*) FILTER (WHERE daily_spent < 0) AS negative_spend_rows,
       count(*) FILTER (WHERE campaign_date <> CAST(CAST(campaign_date AS DATE) AS TIMESTAMP)) AS off_midnight_rows,
       min(CAST(campaign_date AS DATE)) AS first_day, max(CAST(campaign_date AS DATE)) AS last_day
FROM ya_ads
UNION ALL
SELECT 'vk_ads' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vk_ads) AS d) AS repeated_rows,
       count(*) FILTER (WHERE utm_source IS NULL OR utm_medium IS NULL OR utm_campaign IS NULL) AS null_tag_rows,
       count(*) FILTER (WHERE daily_spent = 0) AS zero_spend_rows,
       count(*) FILTER (WHERE daily_spent < 0) AS negative_spend_rows,
       count(*) FILTER (WHERE campaign_date <> CAST(CAST(campaign_date AS DATE) AS TIMESTAMP)) AS off_midnight_rows,
       min(CAST(campaign_date AS DATE)) AS first_day, max(CAST(campaign_date AS DATE)) AS last_day
FROM vk_ads
