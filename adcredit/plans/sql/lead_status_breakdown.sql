-- Attributed leads per source, medium and status.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution}
SELECT utm_source, utm_medium, status_id, count(DISTINCT lead_id) AS leads_count,
       count(DISTINCT visitor_id) AS visitors_count, CAST(sum(amount) AS BIGINT) AS amount
FROM attributed WHERE lead_id IS NOT NULL
GROUP BY utm_source, utm_medium, status_id
