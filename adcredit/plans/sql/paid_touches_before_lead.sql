-- Paid visits (repeat rows once) of each attributed buyer up to the lead.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
buyers AS (SELECT visitor_id, utm_source, created_at FROM attributed WHERE status_id = 142 AND visitor_id IS NOT NULL),
touches AS (SELECT DISTINCT s.*, b.utm_source AS winner_source FROM paid AS s JOIN buyers AS b
            ON s.visitor_id = b.visitor_id AND s.visit_date <= b.created_at)
SELECT visitor_id, winner_source AS utm_source, count(*) AS paid_touches, min(visit_date) AS first_paid_visit
FROM touches GROUP BY visitor_id, winner_source
