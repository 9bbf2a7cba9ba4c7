-- Organic share of each day's visits.
SELECT CAST(visit_date AS DATE) AS visit_date, count(*) AS visits,
       count(*) FILTER (WHERE medium = 'organic') AS organic_visits,
       CAST(count(*) FILTER (WHERE medium = 'organic') AS DOUBLE) / count(*) AS organic_share
FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1
