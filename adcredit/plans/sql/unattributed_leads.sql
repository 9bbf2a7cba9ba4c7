-- Distinct lead rows that attribution does not carry, with the first reason that applies.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
distinct_leads AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount, closing_reason, status_id FROM leads),
missing AS (
    SELECT * FROM distinct_leads AS d
    WHERE NOT EXISTS (
        SELECT 1 FROM attributed AS a
        WHERE a.lead_id IS NOT NULL
          AND a.lead_id IS NOT DISTINCT FROM d.lead_id AND a.visitor_id IS NOT DISTINCT FROM d.visitor_id
          AND a.created_at IS NOT DISTINCT FROM d.created_at AND a.amount IS NOT DISTINCT FROM d.amount
          AND a.closing_reason IS NOT DISTINCT FROM d.closing_reason AND a.status_id IS NOT DISTINCT FROM d.status_id)
),
per_visitor AS (
    SELECT visitor_id, min(visit_date) AS first_dated FROM paid WHERE visitor_id IS NOT NULL GROUP BY visitor_id
),
winner AS (SELECT visitor_id, visit_date AS winner_date FROM attributed WHERE visitor_id IS NOT NULL)
SELECT m.lead_id, m.visitor_id, m.created_at, m.amount, m.closing_reason, m.status_id,
       CASE WHEN m.visitor_id IS NULL THEN 'no_visitor'
            WHEN w.visitor_id IS NULL THEN 'no_paid_visit'
            WHEN pv.first_dated IS NULL OR pv.first_dated > m.created_at THEN 'lead_before_click'
            WHEN w.winner_date IS NULL OR w.winner_date > m.created_at THEN 'later_click'
            ELSE 'tie_loser' END AS reason
FROM missing AS m
LEFT JOIN per_visitor AS pv ON m.visitor_id = pv.visitor_id
LEFT JOIN winner AS w ON m.visitor_id = w.visitor_id
