-- Kaplan-Meier estimate of the share sold, with unsold leads watched until the log's last write.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
log AS (SELECT lead_id, min(updated_at) FILTER (status_id = 142) AS sold_at FROM lead_history GROUP BY lead_id),
watched AS (
    SELECT utm_source, sold_at, greatest(0, coalesce(sold_at, (SELECT max(updated_at) FROM lead_history))::DATE - visit_date::DATE) AS days
    FROM attributed JOIN log USING (lead_id)
),
sold AS (SELECT utm_source, days, count(*) AS sales FROM watched WHERE sold_at IS NOT NULL GROUP BY ALL),
risk AS (
    SELECT sold.utm_source, sold.days, sales, count(*) AS leads_watched
    FROM sold JOIN watched ON watched.utm_source IS NOT DISTINCT FROM sold.utm_source AND watched.days >= sold.days GROUP BY ALL
)
SELECT utm_source, days::BIGINT AS days, sales, leads_watched,
    1 - product(1 - sales / leads_watched) OVER (PARTITION BY utm_source ORDER BY days) AS sold_share
FROM risk
