-- Attribution: each visitor's latest paid visit, with the first lead at or after it.  Reads the relation `paid`.
latest_visit AS (
    SELECT DISTINCT ON (visitor_id)
        visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, content AS utm_content
    FROM paid
    ORDER BY visitor_id, visit_date DESC NULLS FIRST, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST, content NULLS LAST
),
first_lead AS (
    SELECT DISTINCT ON (leads.visitor_id) leads.*
    FROM leads SEMI JOIN latest_visit ON leads.visitor_id = latest_visit.visitor_id AND leads.created_at >= latest_visit.visit_date
    ORDER BY leads.visitor_id, created_at, lead_id NULLS LAST, amount NULLS LAST, status_id NULLS LAST, closing_reason NULLS LAST
),
attributed AS (
    SELECT latest_visit.*, lead_id, created_at, amount, closing_reason, status_id
    FROM latest_visit LEFT JOIN first_lead USING (visitor_id)
)
