-- Visitors with 50 or more visits on one day.
SELECT CAST(visit_date AS DATE) AS visit_date, visitor_id, count(*) AS visits
FROM sessions
WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 50
