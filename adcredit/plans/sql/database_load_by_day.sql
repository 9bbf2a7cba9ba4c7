-- Rows per table and calendar day.
SELECT 'sessions' AS table_name, visit_date::DATE AS load_day, count(*) AS row_count FROM sessions GROUP BY ALL
UNION ALL SELECT 'leads', created_at::DATE, count(*) FROM leads GROUP BY ALL
UNION ALL SELECT 'ya_ads', campaign_date::DATE, count(*) FROM ya_ads GROUP BY ALL
UNION ALL SELECT 'vk_ads', campaign_date::DATE, count(*) FROM vk_ads GROUP BY ALL
