-- Return visits and sales of each week's new visitors.
WITH visits AS (
    SELECT DISTINCT visitor_id, date_trunc('week', visit_date)::DATE AS week FROM sessions
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
),
cohorts AS (SELECT visitor_id, min(week) AS cohort_week FROM visits GROUP BY visitor_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_visitors FROM cohorts GROUP BY cohort_week),
sold AS (SELECT DISTINCT * FROM leads WHERE status_id = 142),
happened AS (
    SELECT visitor_id, week, 1 AS active, 0 AS sale, 0 AS amount FROM visits
    UNION ALL SELECT visitor_id, date_trunc('week', created_at)::DATE, 0, 1, coalesce(amount, 0) FROM sold
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, any_value(cohort_visitors) AS cohort_visitors,
    sum(active)::BIGINT AS active_visitors, sum(sale)::BIGINT AS sales, sum(amount)::BIGINT AS revenue
FROM happened JOIN cohorts USING (visitor_id) JOIN sizes USING (cohort_week)
WHERE week >= cohort_week GROUP BY cohort_week, week
