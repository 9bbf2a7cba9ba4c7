-- A visit 30 minutes or more after the visitor's last one begins a new browsing session.
WITH visits AS (SELECT DISTINCT * FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL),
marked AS (
    SELECT *, coalesce(visit_date >= lag(visit_date) OVER (PARTITION BY visitor_id ORDER BY visit_date) + INTERVAL 30 MINUTE, TRUE)::INT AS starts FROM visits
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY visitor_id ORDER BY visit_date) AS number FROM marked),
landing AS (
    SELECT DISTINCT ON (visitor_id, number) visitor_id, number, source, medium, campaign FROM numbered
    ORDER BY visitor_id, number, visit_date, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST
)
SELECT visitor_id, min(visit_date) AS session_start, max(visit_date) AS session_end, count(*) AS visits,
    any_value(landing.source) AS landing_source, any_value(landing.medium) AS landing_medium, any_value(landing.campaign) AS landing_campaign
FROM numbered JOIN landing USING (visitor_id, number) GROUP BY visitor_id, number
