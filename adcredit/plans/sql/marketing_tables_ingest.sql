-- Row counts, distinct rows and NULL-key rows of the four raw tables.
SELECT 'sessions' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions) AS d) AS distinct_rows,
       count(*) FILTER (WHERE visitor_id IS NULL OR visit_date IS NULL) AS null_key_rows
FROM sessions
UNION ALL
SELECT 'leads' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM leads) AS d) AS distinct_rows,
       count(*) FILTER (WHERE lead_id IS NULL OR visitor_id IS NULL OR created_at IS NULL) AS null_key_rows
FROM leads
UNION ALL
SELECT 'ya_ads' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ya_ads) AS d) AS distinct_rows,
       count(*) FILTER (WHERE campaign_date IS NULL OR utm_source IS NULL OR daily_spent IS NULL) AS null_key_rows
FROM ya_ads
UNION ALL
SELECT 'vk_ads' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM vk_ads) AS d) AS distinct_rows,
       count(*) FILTER (WHERE campaign_date IS NULL OR utm_source IS NULL OR daily_spent IS NULL) AS null_key_rows
FROM vk_ads
