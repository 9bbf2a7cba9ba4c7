-- Sales by the CRM's change log, and the days from click to sale that cover 90% of them.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
now AS (SELECT DISTINCT ON (lead_id) lead_id, status_id FROM lead_history ORDER BY lead_id, updated_at DESC, change_id DESC),
closed AS (SELECT lead_id, min(updated_at) AS closed_at FROM lead_history WHERE status_id = 142 GROUP BY lead_id)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS sales,
    quantile_disc(closed_at::DATE - visit_date::DATE, 0.9)::BIGINT AS close_sales_90perc
FROM attributed JOIN closed USING (lead_id)
WHERE utm_source IN ('yandex', 'vk') AND lead_id IN (SELECT lead_id FROM now WHERE status_id = 142)
GROUP BY ALL
