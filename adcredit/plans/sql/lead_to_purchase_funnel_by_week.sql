-- Leads and purchases per week of the click and tag triple.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution}
SELECT date_trunc('week', visit_date)::DATE AS week_start, utm_source, utm_medium, utm_campaign,
    count(DISTINCT lead_id) AS leads_count,
    count(DISTINCT visitor_id) FILTER (status_id = 142) AS purchases_count,
    purchases_count / leads_count AS conversion_rate
FROM attributed WHERE lead_id IS NOT NULL GROUP BY ALL
