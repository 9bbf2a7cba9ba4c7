-- Visits and distinct visitors per day, source and medium.
SELECT CAST(visit_date AS DATE) AS visit_date, source, medium, count(*) AS visits,
       count(DISTINCT visitor_id) AS visitors, medium IS NOT NULL AND medium <> 'organic' AS paid
FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1, 2, 3
