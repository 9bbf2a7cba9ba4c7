-- Buyers per source and number of paid visits up to their lead.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
lengths AS (
    SELECT b.visitor_id, b.utm_source, count(*) AS paid_visits
    FROM attributed AS b JOIN (SELECT DISTINCT * FROM paid) AS s ON s.visitor_id = b.visitor_id AND s.visit_date <= b.created_at
    WHERE b.status_id = 142 GROUP BY ALL
)
SELECT utm_source, paid_visits, count(*) AS buyers, count(*) / sum(count(*)) OVER (PARTITION BY utm_source) AS share
FROM lengths GROUP BY utm_source, paid_visits
