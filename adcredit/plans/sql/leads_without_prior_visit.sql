-- Leads with no visit of their visitor at or before creation.
SELECT DISTINCT l.lead_id, l.visitor_id, l.created_at, l.amount, l.closing_reason, l.status_id,
       NOT EXISTS (SELECT 1 FROM sessions AS s WHERE s.visitor_id = l.visitor_id) AS never_seen
FROM leads AS l
WHERE l.visitor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sessions AS s WHERE s.visitor_id = l.visitor_id
                  AND s.visit_date IS NOT NULL AND s.visit_date <= l.created_at)
