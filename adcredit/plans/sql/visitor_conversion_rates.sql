-- Lead and purchase rates of attributed visitors.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
c AS (
    SELECT utm_source, utm_medium,
           count(*) FILTER (WHERE visitor_id IS NOT NULL) AS visitors,
           count(*) FILTER (WHERE visitor_id IS NOT NULL AND lead_id IS NOT NULL) AS with_lead,
           count(*) FILTER (WHERE visitor_id IS NOT NULL AND status_id = 142) AS buyers
    FROM attributed GROUP BY utm_source, utm_medium
)
SELECT utm_source, utm_medium, visitors, with_lead, buyers,
       CAST(with_lead AS DOUBLE) / nullif(visitors, 0) AS lead_rate,
       CAST(buyers AS DOUBLE) / nullif(visitors, 0) AS purchase_rate
FROM c
