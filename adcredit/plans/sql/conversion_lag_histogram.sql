-- Attributed leads per source, outcome and lag.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution}
SELECT utm_source, coalesce(status_id = 142, false) AS won,
       CAST(CAST(created_at AS DATE) - CAST(visit_date AS DATE) AS INTEGER) AS lag,
       count(*) AS leads_count
FROM attributed WHERE lead_id IS NOT NULL
GROUP BY ALL
