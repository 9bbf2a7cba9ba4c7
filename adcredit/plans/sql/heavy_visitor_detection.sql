-- Visitors with at least 300 visits.
SELECT visitor_id, count(*) AS visits, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM sessions) AS share,
       count(*) FILTER (WHERE medium IS NOT NULL AND medium <> 'organic') AS paid_visits,
       count(DISTINCT CAST(visit_date AS DATE)) AS active_days, min(visit_date) AS first_visit, max(visit_date) AS last_visit
FROM sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id HAVING count(*) >= 300
